"""Streaming aggregations for product totals, category series and forecast scores.

There is no watermark, so bookings and repeated forecasts are handled correctly however late they arrive.
State grows with the number of products, category weeks and logged forecasts, not with weekly rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hemline.functions.metrics import ErrorMetrics
from hemline.operators.rollup import past_products
from hemline.operators.scoring import pair_with_demand
from hemline.operators.series import category_weekly_series, compute_product_totals
from hemline.streaming.sinks import start_upserting
from hemline.workspace import materialize

# Upsert keys for each table; pass the same keys to ``read_current``.
TOTALS_KEY = ("id",)
SERIES_KEY = ("category", "week_date")
SCORES_KEY = ("model_name",)


def start_product_totals(
    weekly_rows: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each product's demand and sales totals from a stream of weekly rows."""
    return start_upserting(
        compute_product_totals(weekly_rows), output_dir, TOTALS_KEY, every
    )


def start_category_series(
    weekly_rows: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each category's weekly mean demand, including late-arriving bookings."""
    return start_upserting(
        category_weekly_series(weekly_rows), output_dir, SERIES_KEY, every
    )


def start_forecast_scores(
    forecast_log: DataFrame, panel: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each model's inventory score from a stream of logged forecasts.

    The history is aggregated once, when the query starts.
    """
    metrics = ErrorMetrics()
    scores = (
        pair_with_demand(forecast_log, materialize(past_products(panel, [])))
        .groupBy("model_name")
        .agg(metrics.n_products(), *metrics.stock_totals(), metrics.inventory_score())
    )
    return start_upserting(scores, output_dir, SCORES_KEY, every)
