"""Weekly demand time series. The aggregations support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from hemline.functions.calendar import iso_week_date, week_date, week_key
from hemline.functions.numbers import total
from hemline.operators.encoders import UNKNOWN
from hemline.operators.ranking import with_position


def _with_valid_week_date(panel: DataFrame) -> DataFrame:
    dated_df = panel.withColumn(
        "week_date", week_date(col("year"), col("num_week_iso"))
    )
    return dated_df.filter(col("week_date").isNotNull())


def _aggregate_mean_demand(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("weekly_demand").alias("n_values"),
        avg("weekly_demand").alias("mean_demand"),
    )


def seasonal_profile(panel: DataFrame) -> DataFrame:
    """Compute mean weekly demand by week number across all years."""
    return _aggregate_mean_demand(
        panel.filter(col("num_week_iso").isNotNull()), "num_week_iso"
    )


def weekly_mean_series(panel: DataFrame) -> DataFrame:
    """Compute mean weekly demand by date. Missing weeks are not filled in."""
    return _aggregate_mean_demand(_with_valid_week_date(panel), "week_date")


def category_weekly_series(panel: DataFrame) -> DataFrame:
    """Compute mean weekly demand by category and date, treating null categories as 'unknown'."""
    return _aggregate_mean_demand(
        _with_valid_week_date(panel).fillna({"category": UNKNOWN}),
        "category",
        "week_date",
    )


def product_series(panel: DataFrame) -> DataFrame:
    """Return each product's rows with a valid week date, numbered chronologically in ``step``."""
    dated_df = _with_valid_week_date(panel.filter(col("id").isNotNull())).select(
        "row_id",
        "id",
        "week_date",
        iso_week_date(col("year"), col("num_week_iso")).alias("iso_week_date"),
        "weekly_demand",
    )
    return with_position(dated_df, "step", ["id"], ["week_date", "row_id"]).select(
        "row_id", "id", "week_date", "iso_week_date", "step", "weekly_demand"
    )


def compute_product_totals(panel: DataFrame) -> DataFrame:
    """Compute each product's row count, demand and sales to date, and its latest week as yyyyww."""
    return (
        panel.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            total("weekly_demand").alias("demand_total"),
            total("weekly_sales").alias("sales_total"),
            F.max(week_key(col("year"), col("num_week_iso"))).alias("last_week"),
        )
    )
