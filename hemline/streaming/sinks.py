"""Idempotent sinks that provide exactly-once output, even when a restart replays a micro-batch.

Each micro-batch is published to a folder named after its batch ID, next to the stream's ``_checkpoint``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from hemline.sources.folders import exists, list_names
from hemline.sources.tables import publish_parquet

# Number of batches between full snapshots of an upserted table, which bounds how much readers merge.
SNAPSHOT_INTERVAL = 20

_BATCH_PREFIX = "batch="


def _get_batch_path(folder: str, number: int) -> str:
    return f"{folder}/{_BATCH_PREFIX}{number}"


def start_publishing(
    stream: DataFrame,
    folder: str,
    publish_batch: Callable[[DataFrame, int, str], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``publish_batch(batch_df, batch_id, path)`` once per micro-batch.

    The callback must create ``path`` atomically. ``every`` sets the trigger interval, such as
    '1 minute'; if omitted, the query processes all available data and stops.
    """

    def publish_if_absent(batch_df: DataFrame, number: int) -> None:
        path = _get_batch_path(folder, number)
        if exists(batch_df.sparkSession, path):
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish_batch(batch_df, number, path)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(publish_if_absent)
        .start()
    )


def _list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    batch_dirs = (
        name for name in list_names(spark, folder) if name.startswith(_BATCH_PREFIX)
    )
    batch_ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs)
    if not batch_ids:
        raise FileNotFoundError(f"Nothing has been published in {folder} yet")
    return batch_ids


def read_appended(spark: SparkSession, folder: str, part: str = "") -> DataFrame:
    """Read all published batches, or only the table named ``part`` within each batch."""
    _list_batch_ids(spark, folder)
    reader = spark.read.option("recursiveFileLookup", True)
    return reader.parquet(f"{folder}/{_BATCH_PREFIX}*/{part}")


def _read_since_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    latest_id = _list_batch_ids(spark, folder)[-1]
    paths = (
        _get_batch_path(folder, n)
        for n in range(latest_id - latest_id % SNAPSHOT_INTERVAL, latest_id + 1)
    )
    return spark.read.option("basePath", folder).parquet(*paths)


def _get_latest_per_key(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row = struct(*versions_df.drop("batch").columns)
    return (
        versions_df.groupBy(*keys)
        .agg(max_by(row, "batch").alias("row"))
        .select("row.*")
    )


def start_upserting(
    aggregate_df: DataFrame, folder: str, keys: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate for ``read_current``, writing changed rows and periodic full snapshots."""

    def publish_batch(batch_df: DataFrame, number: int, path: str) -> None:
        if number and number % SNAPSHOT_INTERVAL == 0:
            existing_df = _read_since_snapshot(batch_df.sparkSession, folder)
            versions_df = existing_df.unionByName(
                batch_df.withColumn("batch", lit(number))
            )
            batch_df = _get_latest_per_key(versions_df, keys)
        publish_parquet(batch_df, path)

    return start_publishing(aggregate_df, folder, publish_batch, every, mode="update")


def read_current(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key in a table written by ``start_upserting``."""
    return _get_latest_per_key(_read_since_snapshot(spark, folder), keys)
