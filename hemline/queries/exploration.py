"""Queries for input data profiling and weekly demand time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hemline.jobs.exploration import explore
from hemline.operators import profiling, series
from hemline.operators.levels import unseen_levels
from hemline.operators.rollup import past_products
from hemline.schema import CATEGORICALS
from hemline.sources.tables import (
    get_input_paths,
    new_products,
    read_table,
    weekly_panel,
)
from hemline.workspace import new_scratch_path

MEASURES = (
    "life_cycle_length",
    "num_stores",
    "num_sizes",
    "price",
    "weekly_sales",
    "weekly_demand",
    "production",
)


def _read_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("weekly_panel", "new_products")
    }


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, missing values and string lengths of every history and catalogue column."""
    return profiling.profile_tables(
        profiling.completeness, _read_input_tables(spark, data_dir)
    )


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every history and catalogue column."""
    return profiling.profile_tables(
        profiling.cardinality, _read_input_tables(spark, data_dir)
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation, range and exact quartiles of both inputs' numeric columns."""
    return profiling.profile_tables(
        profiling.numeric_summary, _read_input_tables(spark, data_dir)
    )


def approx_profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every history column without shuffling its values."""
    return profiling.approximate_cardinality(weekly_panel(spark, data_dir))


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the history's measures without shuffling their values."""
    return profiling.approximate_quartiles(weekly_panel(spark, data_dir), MEASURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per category and per season."""
    return profiling.value_counts(weekly_panel(spark, data_dir))


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of weekly demand with equal-width bins."""
    return profiling.histogram(weekly_panel(spark, data_dir))


def unseen_levels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalogue's categorical levels unseen in past products. Forecasts use defaults for these."""
    catalogue_df = new_products(spark, data_dir)
    past_df = past_products(weekly_panel(spark, data_dir), CATEGORICALS)
    return unseen_levels(catalogue_df, past_df, CATEGORICALS).select(
        "column_name",
        "level",
        col("n").alias("n_products"),
        (col("n") / catalogue_df.agg(count("*")).scalar()).alias("share"),
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonality as mean weekly demand by week number."""
    return series.seasonal_profile(weekly_panel(spark, data_dir))


def weekly_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly demand by date."""
    return series.weekly_mean_series(weekly_panel(spark, data_dir))


def category_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly demand by category and date."""
    return series.category_weekly_series(weekly_panel(spark, data_dir))


def product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weekly demand time series, with dates under both week conventions."""
    return series.product_series(weekly_panel(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report and return its table names and row counts."""
    return explore(spark, *get_input_paths(data_dir), new_scratch_path(spark, "report"))
