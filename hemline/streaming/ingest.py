"""Ingest a table of export lines in resumable micro-batches and read streaming ingestion output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hemline.schema import HISTORY_EXPORT
from hemline.sources.exports import DECIMAL_COMMA, Dialect
from hemline.sources.folders import exists, atomic_publish
from hemline.sources.ingest import Load, load_lines
from hemline.sources.tables import build_stream_reader
from hemline.streaming.sinks import read_appended, start_publishing

LINES_PER_BATCH = 20_000_000


def start_line_ingest(
    lines: DataFrame,
    folder: str,
    dialect: Dialect = DECIMAL_COMMA,
    lines_per_batch: int = LINES_PER_BATCH,
) -> StreamingQuery:
    """Ingest a table of history lines in micro-batches of complete exports, resuming on restart.

    An export's lines may be anywhere in the table, so the first run hash-partitions them by file name
    into buckets of about ``lines_per_batch`` lines, without a shuffle. Each micro-batch reads one
    bucket ID from the stream and loads that bucket.
    """
    spark = lines.sparkSession
    backlog_dir = f"{folder}/backlog"
    if not exists(spark, backlog_dir):
        n_buckets = max(1, math.ceil(lines.count() / lines_per_batch))
        with atomic_publish(spark, backlog_dir) as staging:
            bucket_id = pmod(xxhash64("file_name"), lit(n_buckets))
            lines.withColumn("lot", bucket_id).write.partitionBy("lot").parquet(
                f"{staging}/lines"
            )
            spark.range(n_buckets, numPartitions=n_buckets).toDF("lot").write.parquet(
                f"{staging}/tickets"
            )
    backlog_df = spark.read.schema(f"{lines.schema.toDDL()}, lot long").parquet(
        f"{backlog_dir}/lines"
    )

    def publish_batch(batch_df: DataFrame, _batch_id: int, path: str) -> None:
        bucket_ids = [row.lot for row in batch_df.collect()]
        load_lines(
            backlog_df.filter(col("lot").isin(bucket_ids)).drop("lot"),
            HISTORY_EXPORT,
            dialect,
            path,
        )

    return start_publishing(
        build_stream_reader(spark, "lot long", 1).parquet(f"{backlog_dir}/tickets"),
        folder,
        publish_batch,
    )


def read_ingested(spark: SparkSession, folder: str) -> Load:
    """Read all rows accepted and rejected so far by ``start_line_ingest`` or ``follow_exports``."""
    return Load(
        read_appended(spark, folder, "accepted"),
        read_appended(spark, folder, "rejected"),
    )
