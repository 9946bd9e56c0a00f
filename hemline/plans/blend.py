"""Average plans or fold forecasts by product, and compare product ids across plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from hemline.functions.numbers import (
    finite_or_null,
    forecast_in_units,
    total,
    truncate_to_units,
)
from hemline.plans.files import PLAN_PREFIX, PLAN_SUFFIX
from hemline.sources.tables import create_small_df

BLEND_SIZE = 5


def get_latest_plan_names(plans_df: DataFrame, n: int = BLEND_SIZE) -> list[str]:
    """Return the ``n`` plan file names that sort last, in descending order. Includes blended plans."""
    file_name = col("file_name")
    names_df = plans_df.filter(
        file_name.startswith(PLAN_PREFIX) & file_name.endswith(PLAN_SUFFIX)
    ).select(file_name)
    return [
        row.file_name for row in names_df.distinct().orderBy(file_name.desc()).head(n)
    ]


def _group_entries_by_product(
    plans_df: DataFrame, plan_names: Sequence[str]
) -> DataFrame:
    """Group by ``id`` into an ``entries`` array with one (``n_rows``, ``vote``) struct per plan.

    ``vote`` is the plan's quantity for the product, or null if it is missing or has conflicting
    values. The few plans are pivoted into one row, so matching takes a single shuffle by product.
    """
    entries = []
    for name in plan_names:
        in_plan = col("file_name") == name
        units = when(in_plan, col("production"))
        consistent_units = when(F.min(units) == F.max(units), F.min(units))
        entries.append(
            struct(count_if(in_plan).alias("n_rows"), consistent_units.alias("vote"))
        )
    entries_array = array(*entries).cast("array<struct<n_rows long, vote long>>")
    return (
        plans_df.filter(col("file_name").isin(list(plan_names)))
        .groupBy("id")
        .agg(entries_array.alias("entries"))
    )


def blend(plans_df: DataFrame, plan_names: Sequence[str]) -> DataFrame:
    """Average the plans' quantities for each product in the first plan, truncating toward zero.

    A plan with missing or conflicting quantities for a product is excluded from that average.
    """
    in_base = col("id").isNotNull() & (get("entries", 0)["n_rows"] > 0)
    # Sum as decimals to avoid overflow and rounding.
    total_units = aggregate(
        "votes", lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x
    )
    return (
        _group_entries_by_product(plans_df, plan_names)
        .filter(in_base)
        .select("id", array_compact("entries.vote").alias("votes"))
        .select("id", total_units.alias("units"), size("votes").alias("n_plans"))
        .selectExpr("id", "units div nullif(n_plans, 0) AS production", "n_plans")
    )


def compare_plan_keys(plans_df: DataFrame, plan_names: Sequence[str]) -> DataFrame:
    """Count each plan's null and duplicate ids, and its missing and extra ids versus the first plan."""
    has_id = col("id").isNotNull()
    n_rows = col("entry.n_rows")
    in_plan = n_rows > 0
    in_base = get("entries", 0)["n_rows"] > 0
    counts_df = (
        _group_entries_by_product(plans_df, plan_names)
        .select("id", "entries", posexplode("entries").alias("place", "entry"))
        .groupBy((col("place") + 1).alias("plan_rank"))
        .agg(
            total(n_rows).alias("n_rows"),
            total(when(~has_id, n_rows)).alias("n_null_ids"),
            count_if(has_id & in_plan).alias("n_ids"),
            count_if(has_id & (n_rows > 1)).alias("n_repeated_ids"),
            count_if(has_id & in_base & ~in_plan).alias("n_missing"),
            count_if(has_id & in_plan & ~in_base).alias("n_extra"),
        )
    )
    ranks_df = create_small_df(
        plans_df.sparkSession,
        enumerate(plan_names, start=1),
        "plan_rank int, file_name string",
    )
    same_ids = (col("n_missing") == 0) & (col("n_extra") == 0)
    report_df = ranks_df.join(counts_df, "plan_rank", "left").fillna(0)
    return report_df.select("file_name", *counts_df.columns, same_ids.alias("same_ids"))


def average_folds(predictions_df: DataFrame) -> DataFrame:
    """Build one plan per model from logged fold predictions.

    Finite predictions are deduplicated by model, product and fold, converted back from log scale
    where needed, clipped to a lower bound, averaged and truncated.
    """
    forecast = forecast_in_units(col("raw_output"), col("log_target"))
    return (
        predictions_df.filter(finite_or_null(col("raw_output")).isNotNull())
        .dropDuplicates(["model_name", "id", "fold"])
        .groupBy("model_name", "id")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg(forecast).alias("mean_forecast"),
        )
        .withColumn("production", truncate_to_units(col("mean_forecast")))
    )
