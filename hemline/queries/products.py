"""Product-level rollups, holdout splits and fold assignments for the weekly panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hemline.functions.hashing import is_held_out
from hemline.jobs.product_store import apply_load, read_product_table
from hemline.jobs.reporting import report
from hemline.operators.rollup import get_first_product_rows, product_table
from hemline.operators.splits import (
    assign_balanced_folds,
    split_by_product,
    count_split_products,
)
from hemline.sources.tables import weekly_panel
from hemline.workspace import new_scratch_path


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per past product with its totals and each attribute's first non-null value."""
    return product_table(weekly_panel(spark, data_dir))


def product_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history into the product table, one ``loaded_at`` year at a time, and return it."""
    panel_df = weekly_panel(spark, data_dir)
    table_dir = new_scratch_path(spark, "product-table")
    years = sorted(
        year for (year,) in panel_df.select(F.year("loaded_at")).distinct().collect()
    )
    for year in years:
        # A range filter on the raw column supports predicate pushdown; filtering on year() does not.
        in_year = col("loaded_at").between(
            f"{year:04d}-01-01", f"{year:04d}-12-31 23:59:59.999999"
        )
        apply_load(panel_df.filter(in_year), str(year), table_dir)
    return read_product_table(spark, table_dir) if years else product_table(panel_df)


def product_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each weekly row's product is in the 20% and 35% holdout sets."""
    panel_df = weekly_panel(spark, data_dir).filter(col("id").isNotNull())
    report("Split", count_split_products(panel_df))
    holdout_flags = (
        is_held_out(col("id"), pct / 100).alias(f"held_out_{pct}") for pct in (20, 35)
    )
    return panel_df.select("row_id", "id", *holdout_flags)


def holdout_side_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products in the backtest training and holdout sets."""
    return count_split_products(weekly_panel(spark, data_dir))


def holdout_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout products in catalogue format, with their actual total demand."""
    return get_first_product_rows(
        split_by_product(weekly_panel(spark, data_dir)).held_out
    )


def balanced_product_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign past products to five reproducible random folds whose sizes differ by at most one."""
    return assign_balanced_folds(weekly_panel(spark, data_dir))
