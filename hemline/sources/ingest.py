"""Load CSV exports into typed tables and read job inputs in any supported format."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DateType, LongType, StructField, StructType

from hemline.operators.ranking import top_per_key
from hemline.schema import CATALOGUE_EXPORT, HISTORY_EXPORT, PHASE_DATES
from hemline.sources.exports import (
    ACCEPTED,
    NO_ID,
    SKIPPED,
    LOSSLESS_DIALECT,
    Dialect,
    has_export_marker,
    validate_lines,
)
from hemline.sources.folders import (
    exists,
    is_parquet_path,
    get_next_version_path,
    atomic_publish,
    write_json,
)
from hemline.sources.lines import read_lines, read_records
from hemline.sources.tables import publish_tables, nullify_non_finite
from hemline.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


class Load(NamedTuple):
    """The result of loading an export: accepted typed rows and rejected lines."""

    accepted: DataFrame
    rejected: DataFrame


def load_lines(
    lines: DataFrame,
    columns: StructType,
    dialect: Dialect,
    path: str,
    keep: Sequence[str] = (ACCEPTED,),
) -> Load:
    """Atomically publish ``<path>/accepted`` and ``<path>/rejected``, parsing each line once.

    ``keep`` lists the line statuses to accept. A missing ``row_id`` defaults to the ``line_id``.
    """
    spark = lines.sparkSession
    status = col("verdict")
    is_accepted = status.isin(*keep)
    validated_df = (
        validate_lines(lines, columns, dialect)
        .filter(status != SKIPPED)
        .withColumn("line_text", when(~is_accepted, col("line_text")))
        .persist()
    )
    row_id = (
        coalesce("row_id", "line_id") if "row_id" in columns.names else col("line_id")
    )
    value_cols = (name for name in columns.names if name != "row_id")
    accepted_df = validated_df.filter(is_accepted).select(
        row_id.alias("row_id"), "file_name", *value_cols
    )
    rejected_df = validated_df.filter(~is_accepted).select(
        "file_name", "line_no", status.alias("reason"), "line_text"
    )
    try:
        return Load(
            **publish_tables(
                spark, path, {"accepted": accepted_df, "rejected": rejected_df}
            )
        )
    finally:
        validated_df.unpersist()


def _read_parquet(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read a Parquet table, filling missing columns with nulls as the CSV parser does."""
    df = spark.read.parquet(path).drop("file_name")
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in columns
        if f.name not in existing_cols
    }
    return nullify_non_finite(df.withColumns(missing_cols))


def _load_export(
    spark: SparkSession,
    path: str,
    columns: StructType,
    dialect: Dialect,
    keep: Sequence[str],
) -> Load:
    """Parse CSV files into scratch tables. A cleaned export's marker file overrides ``dialect``."""
    dialect = LOSSLESS_DIALECT if has_export_marker(spark, path) else dialect
    if dialect.lossless:
        typed_fields = [
            StructField(f.name, DateType()) if f.name in PHASE_DATES else f
            for f in columns
        ]
        row_id_fields = (
            [StructField("row_id", LongType())] if columns is HISTORY_EXPORT else []
        )
        columns = StructType(row_id_fields + typed_fields)
    lines = read_records(spark, path) if dialect.lossless else read_lines(spark, path)
    return load_lines(lines, columns, dialect, new_scratch_path(spark, "input"), keep)


def get_quarantine_folder(output_path: str, input_name: str) -> str:
    """Return the quarantine folder for one input, located next to ``output_path`` and versioned per run."""
    return f"{output_path.rstrip('/')}_set_aside/{input_name}"


def _quarantine_rows(
    path: str,
    used: DataFrame,
    input_name: str,
    beside: str | None,
    **rejected: DataFrame,
) -> None:
    """Quarantine the ``rejected`` rows and their counts next to the output path ``beside``.

    Raise if unreadable lines outnumber the ``used`` rows, or if rejected rows would be silently
    dropped because ``beside`` is None.
    """
    spark = used.sparkSession
    counts = {
        f"n_{name}": df.count() for name, df in {"used": used, **rejected}.items()
    }
    message = ", ".join(
        f"{counts[f'n_{name}']} lines of {path} are {name}"
        for name in rejected
        if counts[f"n_{name}"]
    )
    if beside is not None:
        report_path = get_next_version_path(
            spark, get_quarantine_folder(beside, input_name)
        )
        with atomic_publish(spark, report_path) as staging:
            for name, df in rejected.items():
                df.write.parquet(f"{staging}/{name}")
            write_json(spark, f"{staging}/counts.json", {"input": path, **counts})
        message = message and f"{message}; see {report_path}"
    if counts.get("n_unreadable", 0) > counts["n_used"]:
        raise ValueError(
            f"{message}. That is most of them: is the decimal mark the right one?"
        )
    if message and beside is None:
        raise ValueError(f"{message}, and there is no output beside which to keep them")
    if message:
        log.warning(message)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return is_parquet_path(spark, path)


def read_history(
    spark: SparkSession, path: str, dialect: Dialect, beside: str | None = None
) -> DataFrame:
    """Read the weekly history from a Parquet table, a CSV file, a folder of CSV files or a cleaned export.

    CSV is parsed once into a scratch table, with ``row_id`` defaulting to the line's position. Rows
    without a product ID are kept. Unreadable lines and their count are quarantined next to the output
    path ``beside`` (see ``get_quarantine_folder``); if ``beside`` is None, they fail the read.
    """
    if _is_parquet(spark, path):
        df = _read_parquet(spark, path, HISTORY_EXPORT)
        if "row_id" not in df.columns:
            raise ValueError(
                f"{path} needs a unique row_id, to say which of a product's rows is first"
            )
        return df
    result = _load_export(spark, path, HISTORY_EXPORT, dialect, keep=(ACCEPTED, NO_ID))
    _quarantine_rows(
        path, result.accepted, "history", beside, unreadable=result.rejected
    )
    return result.accepted.drop("file_name")


def read_catalogue(
    spark: SparkSession, path: str, dialect: Dialect, beside: str | None = None
) -> DataFrame:
    """Read the catalogue from any format that ``read_history`` supports.

    Exports are deduplicated by product ID, keeping the first line and quarantining the rest as ``repeated``.
    """
    if _is_parquet(spark, path):
        df = _read_parquet(spark, path, CATALOGUE_EXPORT)
        rejected_by_reason = {}
        if "row_id" not in df.columns:
            return df
    else:
        df, rejected_df = _load_export(
            spark, path, CATALOGUE_EXPORT, dialect, keep=(ACCEPTED,)
        )
        rejected_by_reason = {"unreadable": rejected_df}
    deduped_df = materialize(top_per_key(df, ["id"], ["row_id"], 1, "_copy"))
    _quarantine_rows(
        path,
        deduped_df,
        "catalogue",
        beside,
        **rejected_by_reason,
        repeated=df.join(deduped_df, "row_id", "left_anti"),
    )
    return deduped_df.drop("row_id", "file_name", "_copy")
