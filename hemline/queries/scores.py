"""Queries that evaluate logged forecasts and historical production against actual demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hemline.functions.metrics import ErrorMetrics
from hemline.operators import scoring
from hemline.operators.encoders import UNKNOWN
from hemline.operators.rollup import past_products
from hemline.sources.tables import read_table, weekly_panel

MISSES_PER_CATEGORY = 20

_ERROR_METRICS = ErrorMetrics()


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    products_df = past_products(weekly_panel(spark, data_dir), ["category"])
    forecasts_df = read_table(spark, data_dir, "past_forecasts")
    return scoring.pair_with_demand(
        forecasts_df, products_df.fillna({"category": UNKNOWN})
    )


def _aggregate_by_model(
    spark: SparkSession, data_dir: str, *metrics: Column
) -> DataFrame:
    return (
        _load_forecasts_with_actuals(spark, data_dir)
        .groupBy("model_name")
        .agg(*metrics)
    )


def _build_inventory_metrics(*extra_totals: Column) -> list[Column]:
    return [
        _ERROR_METRICS.n_products(),
        F.sum("demand").alias("total_demand"),
        *extra_totals,
        *_ERROR_METRICS.stock_totals(),
        _ERROR_METRICS.inventory_score(),
    ]


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and shifted MAPE for each model."""
    metrics = (
        _ERROR_METRICS.n_products(),
        _ERROR_METRICS.mae(),
        _ERROR_METRICS.rmse(),
        _ERROR_METRICS.shifted_mape(),
    )
    return _aggregate_by_model(spark, data_dir, *metrics)


def inventory_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lost sales, excess stock and inventory score (lost sales weighted 1.5x)."""
    return _aggregate_by_model(spark, data_dir, *_ERROR_METRICS.inventory_metrics())


def asymmetric_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model by relative error, over all products and over those with positive demand."""
    return _aggregate_by_model(
        spark,
        data_dir,
        _ERROR_METRICS.n_products(),
        _ERROR_METRICS.asymmetric_score().alias("score"),
        _ERROR_METRICS.asymmetric_score(where=col("demand") > 0).alias(
            "score_positive"
        ),
    )


def shortfall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's under-forecast rate and mean error (under-forecasts weighted 3x)."""
    return _aggregate_by_model(spark, data_dir, *_ERROR_METRICS.shortfall_metrics())


def cross_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's RMSE, squared correlation and MAE across folds."""
    scores_df = scoring.fold_scores(
        _load_forecasts_with_actuals(spark, data_dir), ["model_name"]
    )
    return scoring.summarize_folds(scores_df, ["model_name"]).drop("n_rows")


def inventory_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lost sales, excess stock and inventory score by model and category."""
    return (
        _load_forecasts_with_actuals(spark, data_dir)
        .groupBy("model_name", "category")
        .agg(*_build_inventory_metrics())
    )


def costliest_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-cost forecast errors per model and category for planners to review."""
    group_keys = ["model_name", "category"]
    return scoring.costliest_misses(
        _load_forecasts_with_actuals(spark, data_dir), group_keys, MISSES_PER_CATEGORY
    ).select(
        *group_keys,
        "miss_rank",
        "id",
        "demand",
        col("prediction").alias("predicted"),
        "cost"
    )


def past_production_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inventory score of actual production per season, as a baseline for the models."""
    products_df = past_products(
        weekly_panel(spark, data_dir), ["id_season", "production"]
    ).dropna()
    return (
        products_df.withColumn("prediction", col("production").cast("double"))
        .groupBy("id_season")
        .agg(*_build_inventory_metrics(F.sum("production").alias("total_production")))
    )
