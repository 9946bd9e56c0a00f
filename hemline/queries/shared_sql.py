"""Shared SQL fragments for the DuckDB queries, which read the input tables as named views."""

from collections.abc import Iterable

from hemline.schema import ATTRIBUTES


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(template: str, names: Iterable[object]) -> str:
    """Expand the query ``template`` for each name and combine the results with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def split_hash(key: str, seed: int = 42) -> str:
    """Build the seeded hash expression used to assign folds and holdout sets."""
    return f"('0x' || left(md5('{seed}:' || {key}), 15))::BIGINT"


def parse_date(column: str) -> str:
    """Build an expression that parses a day/month/year string as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND right({column}, 4) <> '0000' THEN try_strptime({column}, '%d/%m/%Y')::DATE END"""


def with_vector(table: str) -> str:
    """Build a query that adds the parsed embedding to ``table`` as ``vector`` (null if invalid)."""
    return rf"""
    SELECT * EXCLUDE (numbers), CASE WHEN len(numbers) = 512
        AND len(list_filter(numbers, lambda x: isfinite(x))) = 512 THEN numbers END AS vector
    FROM (SELECT *, list_transform(string_split(trim(image_embedding, ' []()'), ','), lambda t:
        CASE WHEN regexp_full_match(t, ' *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *')
            THEN try_cast(t AS DOUBLE) END) AS numbers FROM {table})"""


def cosine_similarity(left: str, right: str) -> str:
    """Build a cosine similarity expression that evaluates to 0 if either vector is null or zero."""
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def neighbors(queries: str, corpus: str, k: int, eligible: str = "true") -> str:
    """Build a brute-force query for the ``k`` nearest neighbors ``c`` of each product ``q``."""
    return f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, neighbor_id)
        ::INT AS neighbor_rank, neighbor_id, similarity, neighbor_demand
    FROM (SELECT q.id, c.id AS neighbor_id, c.demand AS neighbor_demand,
            {cosine_similarity("q.vector", "c.vector")} AS similarity
        FROM {queries} q JOIN {corpus} c ON {eligible})
    QUALIFY neighbor_rank <= {k}"""


def neighbor_features(queries: str, corpus: str) -> str:
    """Build a query for the four nearest-neighbor features, excluding self-matches in a self-join."""
    join_condition, fallback_demand = (
        ("q.id <> c.id", "max(demand)") if queries == corpus else ("true", "0")
    )
    return f"""
    SELECT id, coalesce(avg(similarity), 0) AS embedding_mean_sim_topk,
        coalesce(max(similarity), 0) AS embedding_max_sim_topk,
        coalesce(avg(neighbor_demand), {fallback_demand}) AS neighbor_mean_demand_topk,
        coalesce(sum(neighbor_demand * similarity) / (sum(similarity) + 1e-6), {fallback_demand})
            AS neighbor_demand_sim_weighted
    FROM {queries} LEFT JOIN ({neighbors(queries, corpus, 20, join_condition)}) USING (id) GROUP BY id"""


_FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite(@) THEN @ END AS @"

IS_HOLDOUT = f"({split_hash('id')} % 10000 < 2000)"
FOLD_EXPR = f"({split_hash('id')} % 5)::INT"

# ``panel`` and ``catalogue`` are the inputs; ``past`` has one row per past product.
WITH_PRODUCTS = f"""
WITH panel AS (
    SELECT * REPLACE ({expand_template(_FINITE_OR_NULL_TEMPLATE, ["price", "weekly_sales", "weekly_demand"])}) FROM weekly_panel
), catalogue AS (
    SELECT * REPLACE ({expand_template(_FINITE_OR_NULL_TEMPLATE, ["price"])}) FROM new_products
), past AS (
    SELECT id, count(*) AS n_rows, coalesce(sum(weekly_demand), 0) AS demand,
        coalesce(sum(weekly_sales), 0) AS sales,
        {expand_template("arg_min(@, row_id) AS @", [*ATTRIBUTES, "year", "production"])}
    FROM panel WHERE id IS NOT NULL GROUP BY id
)"""

WITH_EMBEDDINGS = f"""{WITH_PRODUCTS},
past_photos AS MATERIALIZED ({with_vector("past")}),
new_photos AS MATERIALIZED ({with_vector("catalogue")}),
training AS (FROM past_photos WHERE NOT {IS_HOLDOUT}),
held_out AS (FROM past_photos WHERE {IS_HOLDOUT})"""

# Metric expressions comparing the prediction ``p`` with actual demand ``y``.
LOST = "greatest(y - p, 0)"
EXCESS = "greatest(p - y, 0)"
ERROR_METRICS = "avg(abs(y - p)) AS mae, sqrt(avg((y - p) ** 2)) AS rmse"
STOCK_TOTALS = f"sum({LOST}) AS total_lost_sales, sum({EXCESS}) AS total_excess_stock"
INVENTORY_SCORE = f"""CASE WHEN sum(y) = 0 THEN 0
    ELSE greatest(0, 100 * (1 - (1.5 * sum({LOST}) + sum({EXCESS})) / sum(y))) END AS custom_score"""
