"""Atomic publishing and versioning of folders on any Hadoop file system.

Outputs are written to a hidden staging path and then renamed, so an interrupted job never exposes
partial results. Published folders are never modified or deleted: a later run adds a new version
alongside them. This requires a file system with atomic directory renames.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v\d{6}")

log = logging.getLogger(__name__)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or the first data file under it, has a ``.parquet`` extension."""
    if base_name(path).endswith(".parquet"):
        return True
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    names = list_names(spark, path) if file_system.isDirectory(hadoop_path) else []
    return bool(names) and is_parquet_path(spark, f"{path}/{names[0]}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small metadata dict, such as a model's settings, to a new JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


@contextmanager
def atomic_publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds."""
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(
            f"{path} already exists, and published results are never replaced"
        )
    parent = file_system.makeQualified(target).getParent().toString()
    staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
    _, staging = _resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        if file_system.exists(target):
            raise FileExistsError(f"Another run published {path} first")
        if not file_system.rename(staging, target):
            raise OSError(f"Could not rename {staging_path} to {path}")
        log.info("Published %s", path)
    finally:
        file_system.delete(staging, True)


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version in ``folder``, if any."""
    versions = [
        name for name in list_names(spark, folder) if _VERSION_PATTERN.fullmatch(name)
    ]
    return f"{folder}/{versions[-1]}" if versions else None


def get_version_path_after(folder: str, version_path: str | None) -> str:
    """Return the path of the version after ``version_path``, or of the first version if it is None."""
    version_number = (
        int(base_name(version_path).removeprefix("v")) if version_path else 0
    )
    return f"{folder}/v{version_number + 1:06d}"


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version in ``folder``."""
    return get_version_path_after(folder, get_latest_version_path(spark, folder))
