"""DuckDB SQL equivalents of the queries in ``scores``."""

from hemline.queries.shared_sql import (
    ERROR_METRICS,
    EXCESS,
    INVENTORY_SCORE,
    LOST,
    STOCK_TOTALS,
    WITH_PRODUCTS,
    expand_template,
)

_WITH_FORECAST_ACTUALS = f"""{WITH_PRODUCTS}, pairs AS (
    SELECT DISTINCT model_name, id, fold, coalesce(category, 'unknown') AS category,
        demand AS y, predicted AS p
    FROM past_forecasts JOIN past USING (id) WHERE isfinite(predicted)
)"""


def _build_model_metrics_query(metrics: str) -> str:
    return f"""{_WITH_FORECAST_ACTUALS}
    SELECT model_name, count(*) AS n_products, {metrics} FROM pairs GROUP BY model_name"""


FORECAST_ACCURACY = _build_model_metrics_query(
    f"{ERROR_METRICS}, 100 * avg(abs((y - p) / nullif(y + 1, 0))) AS mape"
)

INVENTORY_METRICS = _build_model_metrics_query(
    f"""{ERROR_METRICS}, avg({LOST}) AS avg_lost_sales_per_product,
    avg({EXCESS}) AS avg_excess_stock_per_product, {STOCK_TOTALS}, {INVENTORY_SCORE}"""
)

_MEAN_LOSS = f"avg((2 * {LOST} + {EXCESS}) / nullif(y + 1e-6, 0))"

ASYMMETRIC_SCORE = _build_model_metrics_query(
    f"""100 / nullif(1 + {_MEAN_LOSS}, 0) AS score,
    100 / nullif(1 + {_MEAN_LOSS} FILTER (y > 0), 0) AS score_positive"""
)

SHORTFALL_REPORT = _build_model_metrics_query(
    f"""avg(3 * {LOST} + {EXCESS}) AS mean_error,
    round(greatest(0, 100 * (1 - mean_error / 50)), 2) AS score,
    100 * avg((p < y)::INT) AS pct_under, 100 * avg((p >= y)::INT) AS pct_over"""
)

CROSS_VALIDATION_REPORT = f"""{_WITH_FORECAST_ACTUALS}
SELECT model_name, count(*)::INT AS n_folds,
    {expand_template("avg(@) AS @_mean, stddev_samp(@) AS @_sd", ["rmse", "r_squared", "mae"])}
FROM (SELECT model_name, {ERROR_METRICS},
        CASE WHEN min(y) < max(y) AND min(p) < max(p) THEN corr(y, p) ** 2 END AS r_squared
    FROM pairs GROUP BY model_name, fold)
GROUP BY model_name"""

INVENTORY_METRICS_BY_CATEGORY = f"""{_WITH_FORECAST_ACTUALS}
SELECT model_name, category, count(*) AS n_products, sum(y) AS total_demand,
    {STOCK_TOTALS}, {INVENTORY_SCORE}
FROM pairs GROUP BY model_name, category"""

COSTLIEST_FORECAST_MISSES = f"""{_WITH_FORECAST_ACTUALS}
SELECT model_name, category,
    row_number() OVER (PARTITION BY model_name, category ORDER BY round(cost, 6) DESC, id)::INT
        AS miss_rank,
    id, y AS demand, p AS predicted, cost
FROM (SELECT *, 1.5 * {LOST} + {EXCESS} AS cost FROM pairs)
QUALIFY miss_rank <= 20"""

PAST_PRODUCTION_SCORE = f"""{WITH_PRODUCTS}
SELECT id_season, count(*) AS n_products, sum(y) AS total_demand,
    sum(p)::BIGINT AS total_production, {STOCK_TOTALS}, {INVENTORY_SCORE}
FROM (SELECT id_season, demand AS y, production AS p FROM past)
WHERE id_season IS NOT NULL AND p IS NOT NULL GROUP BY id_season"""
