"""DuckDB SQL equivalents of the queries in ``products``."""

from hemline.queries.shared_sql import (
    IS_HOLDOUT,
    WITH_PRODUCTS,
    expand_template,
    split_hash,
)
from hemline.schema import ATTRIBUTES

PRODUCT_ROLLUP = f"""{WITH_PRODUCTS}
SELECT id, n_rows, demand AS demand_total, sales AS weekly_sales, {expand_template("@", ATTRIBUTES)}, year
FROM past"""

PRODUCT_TABLE_UPSERT = PRODUCT_ROLLUP

PRODUCT_HOLDOUT_SPLIT = f"""
SELECT row_id, id, {IS_HOLDOUT} AS held_out_20, {split_hash("id")} % 10000 < 3500 AS held_out_35
FROM weekly_panel WHERE id IS NOT NULL"""

HOLDOUT_SIDE_SIZES = f"""
SELECT count(DISTINCT id) FILTER (NOT {IS_HOLDOUT}) AS n_training_products,
    count(DISTINCT id) FILTER ({IS_HOLDOUT}) AS n_held_out_products
FROM weekly_panel"""

HOLDOUT_CATALOGUE = f"""{WITH_PRODUCTS}
SELECT id, {expand_template("@", ATTRIBUTES)}, coalesce(sum(weekly_demand) OVER (PARTITION BY id), 0) AS demand
FROM panel WHERE {IS_HOLDOUT}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1"""

BALANCED_PRODUCT_FOLDS = f"""
SELECT id, row_number() OVER shuffled AS shuffle_rank, (ntile(5) OVER shuffled - 1)::INT AS fold
FROM (SELECT DISTINCT id FROM weekly_panel WHERE id IS NOT NULL)
WINDOW shuffled AS (ORDER BY {split_hash("id")}, id)"""
