"""Entry points that run the streaming jobs on their landing folders.

``every`` sets the trigger interval; if omitted, the job processes all available data and stops.
A job restarted with the same ``output_dir`` resumes from its checkpoint.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hemline.schema import HISTORY_EXPORT, NEW_PRODUCTS, PAST_FORECASTS, WEEKLY_PANEL
from hemline.sources.exports import DECIMAL_COMMA, Dialect
from hemline.sources.ingest import load_lines, read_history
from hemline.sources.lines import read_lines
from hemline.sources.tables import FILES_PER_BATCH, build_stream_reader, stream_folder
from hemline.streaming import aggregates
from hemline.streaming.forecasts import start_photo_forecasts
from hemline.streaming.sinks import start_publishing

# Each micro-batch gets its own row ID range, so that IDs increase in arrival order.
_ROW_IDS_PER_BATCH = 2**40
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def follow_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    *,
    every: str | None = None,
    dialect: Dialect = DECIMAL_COMMA,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest history exports as they land in ``export_dir``, quarantining unreadable lines.

    The stream contains only file paths. File contents are loaded with a batch read, so that a large
    file can be split across tasks and still be matched with its header.
    """
    files = build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).load(
        export_dir, "binaryFile"
    )

    def publish_batch(batch_df: DataFrame, batch_id: int, path: str) -> None:
        lines = read_lines(
            batch_df.sparkSession,
            [_escape_glob(row.path) for row in batch_df.collect()],
        )
        line_id = col("line_id") + batch_id * _ROW_IDS_PER_BATCH
        load_lines(lines.withColumn("line_id", line_id), HISTORY_EXPORT, dialect, path)

    return start_publishing(files.select("path"), output_dir, publish_batch, every)


def watch_product_totals(
    spark: SparkSession, rows_dir: str, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Update each product's totals as Parquet files of weekly rows land in ``rows_dir``."""
    weekly_rows = stream_folder(spark, rows_dir, WEEKLY_PANEL)
    return aggregates.start_product_totals(weekly_rows, output_dir, every)


def watch_category_series(
    spark: SparkSession, rows_dir: str, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Update each category's weekly mean demand as Parquet files of weekly rows land in ``rows_dir``."""
    weekly_rows = stream_folder(spark, rows_dir, WEEKLY_PANEL)
    return aggregates.start_category_series(weekly_rows, output_dir, every)


def follow_catalogue(
    spark: SparkSession,
    products_dir: str,
    history_path: str,
    output_dir: str,
    *,
    every: str | None = None,
    dialect: Dialect = DECIMAL_COMMA,
) -> StreamingQuery:
    """Forecast new products from their nearest neighbors as Parquet files land in ``products_dir``."""
    product_stream = stream_folder(spark, products_dir, NEW_PRODUCTS)
    panel = read_history(spark, history_path, dialect, output_dir)
    return start_photo_forecasts(product_stream, panel, output_dir, every)


def watch_forecast_log(
    spark: SparkSession,
    log_dir: str,
    history_path: str,
    output_dir: str,
    *,
    every: str | None = None,
    dialect: Dialect = DECIMAL_COMMA,
) -> StreamingQuery:
    """Update each model's inventory score as Parquet files of forecasts land in ``log_dir``."""
    forecast_log = stream_folder(spark, log_dir, PAST_FORECASTS)
    panel = read_history(spark, history_path, dialect, output_dir)
    return aggregates.start_forecast_scores(forecast_log, panel, output_dir, every)
