"""DuckDB SQL for the expected output of the ``streams`` jobs once all input has been processed."""

from hemline.queries import exploration_sql, lookalikes_sql, preparation_sql, scores_sql
from hemline.queries.shared_sql import WITH_PRODUCTS

_TOTAL_EXPRS = """coalesce(sum(weekly_demand), 0) AS demand_total,
    coalesce(sum(weekly_sales), 0) AS sales_total"""

STREAM_PANEL_INGEST = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files, {_TOTAL_EXPRS}
FROM ({preparation_sql.INGEST_PANEL_CSV}) GROUP BY id"""

STREAM_PRODUCT_TOTALS = f"""{WITH_PRODUCTS}
SELECT id, count(*) AS n_rows, {_TOTAL_EXPRS},
    max(year::BIGINT * 100 + num_week_iso) FILTER (num_week_iso BETWEEN 1 AND 53) AS last_week
FROM panel WHERE id IS NOT NULL GROUP BY id"""

STREAM_CATEGORY_WEEKLY_SERIES = exploration_sql.CATEGORY_WEEKLY_SERIES

STREAM_NEW_PRODUCT_FORECASTS = lookalikes_sql.KNN_PRODUCTION_PLAN

STREAM_FORECAST_SCORES = f"""
SELECT model_name, n_products, total_lost_sales, total_excess_stock, custom_score
FROM ({scores_sql.INVENTORY_METRICS})"""
