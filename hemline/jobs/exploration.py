"""Exploratory analysis of the history and catalogue, published as a set of report tables."""

from pyspark.sql import DataFrame, SparkSession

from hemline.jobs.reporting import report
from hemline.operators import profiling, series
from hemline.sources.exports import DECIMAL_POINT, Dialect
from hemline.sources.folders import (
    get_latest_version_path,
    get_next_version_path,
    atomic_publish,
)
from hemline.sources.ingest import read_catalogue, read_history
from hemline.sources.tables import create_small_df
from hemline.workspace import map_concurrently

_SHARED_PROFILES = {
    "profile_completeness": profiling.completeness,
    "profile_cardinality": profiling.cardinality,
    "profile_numeric": profiling.numeric_summary,
}
_HISTORY_REPORTS = {
    "value_counts": profiling.value_counts,
    "demand_histogram": profiling.histogram,
    "seasonal_profile": series.seasonal_profile,
    "weekly_mean_series": series.weekly_mean_series,
    "category_weekly_series": series.category_weekly_series,
    "product_series": series.product_series,
}
REPORT_TABLES = (*_SHARED_PROFILES, *_HISTORY_REPORTS)


def explore(
    spark: SparkSession,
    history_path: str,
    catalogue_path: str,
    output_dir: str,
    *,
    dialect: Dialect = DECIMAL_POINT,
) -> DataFrame:
    """Publish profiles, counts, a histogram and demand series as a new version of the report.

    Returns an index listing each ``report_table`` and its ``n_rows``.
    """
    panel = read_history(spark, history_path, dialect, output_dir)
    input_tables = {
        "weekly_panel": panel,
        "new_products": read_catalogue(spark, catalogue_path, dialect, output_dir),
    }

    def build_table(name: str) -> DataFrame:
        if name in _SHARED_PROFILES:
            return profiling.profile_tables(_SHARED_PROFILES[name], input_tables)
        return _HISTORY_REPORTS[name](panel)

    path = get_next_version_path(spark, output_dir)
    with atomic_publish(spark, path) as staging:
        map_concurrently(
            spark,
            lambda name: build_table(name).write.parquet(f"{staging}/{name}"),
            REPORT_TABLES,
        )
    row_counts = map_concurrently(
        spark, lambda name: spark.read.parquet(f"{path}/{name}").count(), REPORT_TABLES
    )
    index_df = create_small_df(
        spark, zip(REPORT_TABLES, row_counts), "report_table string, n_rows long"
    )
    report(path, index_df)
    return index_df


def read_report_table(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read a table from the latest complete report."""
    path = get_latest_version_path(spark, report_dir)
    if path is None:
        raise FileNotFoundError(f"There is no report in {report_dir}")
    return spark.read.parquet(f"{path}/{name}")
