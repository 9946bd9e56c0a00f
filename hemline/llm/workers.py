"""Shared helpers for Arrow UDFs: shipping the library to executors and splitting batches into bounded blocks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hemline.llm.corpus import text_or_empty
from hemline.workspace import new_scratch_path

BLOCK_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors, once per application.

    Does nothing if the library was loaded from an archive, since ``spark-submit`` has already shipped it.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(zip_path)
        stream = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(
            hadoop_path
        )
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices with at most ``block_bytes`` of text each, excluding their last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // block_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_udf(
    docs_df: DataFrame, func: Callable[[pa.Array], object], result_type: str
) -> Column:
    """Apply ``func`` to blocks of non-null texts in an Arrow UDF and return a column with one value per text."""
    ship_library(docs_df.sparkSession)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[block]), arrow_type)
            for block in iter_block_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(text_or_empty(docs_df))


def code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
