"""Skew-tolerant row numbers and running totals, and top-k selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from hemline.workspace import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` with the running total of ``value`` per group, including the current row.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into
    similarly sized partitions, each summed in its own task, and groups that span partitions are
    offset by their total from the preceding partitions. ``order_by`` must be unique within a
    group. If ``keys`` is empty, all rows form one group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    join_key = struct(*keys, "_range")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(value).alias("_weight"))
        .select(
            join_key.alias("_piece"),
            F.sum("_weight").over(offset_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.repartitionById(
            max(1, partitioned_df.rdd.getNumPartitions()), "_range"
        )
        .withColumns({"_piece": join_key, "_within": F.sum(value).over(running_window)})
        .join(broadcast(offsets_df), "_piece", "left")
        .select(
            *df.columns,
            (col("_within") + coalesce("_carried", lit(0))).alias(output_col)
        )
    )


def with_position(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group. Scales to any group size."""
    return with_running_total(df, output_col, lit(1), keys, order_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    For k up to 1,000, Spark limits every group to k rows per task before the shuffle, so no single
    task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
