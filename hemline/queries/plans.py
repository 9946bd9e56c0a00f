"""Queries that validate, blend and summarise production plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hemline.jobs.planning import plan_from_fold_log, publish_blend
from hemline.plans.blend import blend, compare_plan_keys, get_latest_plan_names
from hemline.plans.summary import preview, summarize_plans, totals_by_category
from hemline.sources.tables import new_products, read_table, get_table_path
from hemline.workspace import materialize, new_scratch_path


def _load_latest_plans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    lines_df = read_table(spark, data_dir, "plan_lines")
    return lines_df, get_latest_plan_names(lines_df)


def fold_average_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one plan per model, averaging its logged fold forecasts into whole units."""
    log_path = get_table_path(data_dir, "fold_forecasts")
    return plan_from_fold_log(spark, log_path, new_scratch_path(spark, "plans"))


def blend_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-product average of the five latest plans."""
    return publish_blend(
        *_load_latest_plans(spark, data_dir), new_scratch_path(spark, "plans")
    ).plan


def blend_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten products of the blended plan for review before publishing."""
    return preview(blend(*_load_latest_plans(spark, data_dir)))


def blend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the five latest plans and their blend, labelled 'blend'."""
    lines_df, plan_names = _load_latest_plans(spark, data_dir)
    blended_df = blend(lines_df, plan_names).select(
        lit("blend").alias("file_name"), "id", "production"
    )
    latest_plans_df = lines_df.filter(col("file_name").isin(plan_names))
    return summarize_plans(latest_plans_df.unionByName(materialize(blended_df)))


def plan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the five latest plans has the same product ids as the most recent one."""
    return compare_plan_keys(*_load_latest_plans(spark, data_dir))


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, total units and distribution statistics for every saved plan."""
    return summarize_plans(read_table(spark, data_dir, "plan_lines"))


def plan_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the blended plan's units, retail value and unplanned product count by category."""
    return totals_by_category(
        blend(*_load_latest_plans(spark, data_dir)), new_products(spark, data_dir)
    )
