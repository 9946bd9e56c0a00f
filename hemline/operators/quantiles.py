"""Exact summary statistics, computed without collecting a group's values into a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from hemline.operators.lookup import Lookup
from hemline.operators.ranking import with_running_total
from hemline.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _quantile(probability: float) -> Column:
    """Return the linearly interpolated value at index probability * (n - 1) of the sorted values."""

    def value_at(index: Column) -> Column:
        return F.min(when(col("seen") > index, col("value").cast("double")))

    index = probability * (col("n_values") - 1)
    lower = value_at(floor(index))
    upper = value_at(ceil(index))
    return lower + (upper - lower) * F.max(index - floor(index))


def describe(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and quartiles per key with non-null values.

    Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory. This
    instead counts each distinct value and derives the quartiles from the cumulative counts.
    """
    counts_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(key_col, col(value_col).alias("value"))
        .agg(count("*").alias("n"))
    )
    value = col("value").cast("double")
    n = col("n")
    group_stats_df = counts_df.groupBy(key_col).agg(
        F.sum(n).alias("n_values"), (F.sum(value * n) / F.sum(n)).alias("mean_value")
    )
    cumulative_df = with_running_total(counts_df, "seen", n, [key_col], ["value"])
    sum_of_squares = F.sum(n * (value - col("mean_value")) ** 2)
    return (
        Lookup.of(group_stats_df, key_col)
        .attach(cumulative_df, spread_by=col("value"))
        .groupBy(key_col, "n_values", "mean_value")
        .agg(
            sqrt(try_divide(sum_of_squares, col("n_values") - 1)).alias("std_dev"),
            F.min("value").alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Run ``describe`` on several numeric columns in one scan, keyed by ``column_name``."""
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    return describe(
        numeric_df.unpivot([], columns, "column_name", "value"), "column_name", "value"
    )
