"""DuckDB reference SQL for the ``features`` queries."""

from hemline.functions.colors import MAIN_COLORS
from hemline.operators.encoders import LABEL_ENCODED, TARGET_ENCODED
from hemline.queries.shared_sql import (
    FOLD_EXPR,
    WITH_EMBEDDINGS,
    WITH_PRODUCTS,
    parse_date,
    expand_template,
    neighbor_features,
    union,
)
from hemline.schema import ATTRIBUTES, CATEGORICALS

_PHASE_DATE_EXPRS = (
    f"{parse_date('phase_in')} AS phase_in, {parse_date('phase_out')} AS phase_out"
)
_CALENDAR_EXPRS = """month(phase_in)::INT AS phase_in_month, quarter(phase_in)::INT AS phase_in_quarter,
    month(phase_out)::INT AS phase_out_month,
    coalesce(month(phase_in) BETWEEN 3 AND 8, false)::INT AS is_summer_season,
    coalesce(month(phase_in) NOT BETWEEN 3 AND 8, false)::INT AS is_winter_season"""
_RGB_PATTERN = r"(\d+),[\s\pZ]*(\d+),[\s\pZ]*(\d+)"
_RGB_CHANNEL_EXPRS = ", ".join(
    f"try_cast(regexp_extract(color_rgb, '{_RGB_PATTERN}', {group}) AS DOUBLE) AS {channel}"
    for group, channel in enumerate("rgb", start=1)
)
_COLOR_FLAG_EXPRS = expand_template(
    "coalesce(color_name = upper('@'), false)::INT AS color_@",
    map(str.lower, MAIN_COLORS),
)
_PRICE_DISTRIBUTION_EXPRS = """CASE WHEN price > -1 THEN ln(1 + price) END AS price_log,
    CASE WHEN num_stores > -1 THEN ln(1 + num_stores::DOUBLE) END AS num_stores_log,
    num_stores::BIGINT * num_sizes AS distribution_capacity"""
_ZERO_VECTOR = "list_resize([]::DOUBLE[], 512, 0)"
_ALL_PRODUCTS = """(SELECT 'past' AS source, * FROM past
    UNION ALL BY NAME SELECT 'new' AS source, * FROM catalogue)"""


def _build_vocabulary_cte(products_table: str) -> str:
    levels_sql = union(
        f"""SELECT '@' AS column_name, coalesce(@, 'unknown') AS level, 1 AS n FROM {products_table}
        UNION ALL SELECT '@', 'unknown', 0""",
        LABEL_ENCODED,
    )
    return f"""vocabulary AS (
        SELECT column_name, level,
            (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS code,
            sum(n)::BIGINT AS n_products
        FROM ({levels_sql}) GROUP BY column_name, level)"""


_LABEL_ENCODING_EXPRS = expand_template(
    """coalesce((SELECT code FROM vocabulary WHERE column_name = '@' AND level = p.@),
        (SELECT code FROM vocabulary WHERE column_name = '@' AND level = 'unknown')) AS @_encoded""",
    LABEL_ENCODED,
)


def _build_feature_query(
    products_table: str, training_table: str, label_expr: str
) -> str:
    return f"""{WITH_EMBEDDINGS}, {_build_vocabulary_cte(training_table)}
    SELECT id, id_season, {label_expr} life_cycle_length, num_stores, num_sizes, extended_sizes, price,
        {_CALENDAR_EXPRS}, {_LABEL_ENCODING_EXPRS}, {_COLOR_FLAG_EXPRS}, {_PRICE_DISTRIBUTION_EXPRS}, n.* EXCLUDE (id)
    FROM (SELECT * REPLACE ({_PHASE_DATE_EXPRS}) FROM {products_table}) p
    JOIN ({neighbor_features(products_table, training_table)}) n USING (id)"""


CALENDAR_FEATURES = f"SELECT *, {_CALENDAR_EXPRS} FROM (SELECT row_id, {_PHASE_DATE_EXPRS} FROM weekly_panel)"

COLOR_FEATURES = (
    f"SELECT row_id, {_RGB_CHANNEL_EXPRS}, {_COLOR_FLAG_EXPRS} FROM weekly_panel"
)

PRICE_REACH_FEATURES = f"""{WITH_PRODUCTS}
SELECT row_id, {_PRICE_DISTRIBUTION_EXPRS}, price / nullif(num_stores::DOUBLE + 1, 0) AS price_per_store,
    price / nullif(num_sizes::DOUBLE + 1, 0) AS price_per_size,
    price * distribution_capacity AS price_x_capacity,
    num_stores / nullif(life_cycle_length::DOUBLE + 1, 0) AS stores_per_week
FROM panel"""

EMBEDDING_VECTORS = WITH_EMBEDDINGS + union(
    f"""SELECT '@' AS source, id, CASE WHEN image_embedding IS NULL THEN 'missing'
            WHEN vector IS NULL THEN 'malformed' ELSE 'ok' END AS status, norm,
        CASE WHEN norm > 0 THEN list_transform(vector, lambda x: x / norm) ELSE {_ZERO_VECTOR} END
            AS unit_vector
    FROM (SELECT *, coalesce(sqrt(list_dot_product(vector, vector)), 0) AS norm FROM @_photos)""",
    ["past", "new"],
)

WIDE_DESIGN_TABLE = f"""{WITH_EMBEDDINGS}
SELECT * EXCLUDE (image_embedding)
    REPLACE ({expand_template("coalesce(@::VARCHAR, 'missing') AS @", ["id_season", *CATEGORICALS])})
FROM (SELECT id, demand, {expand_template("@", ATTRIBUTES)}, coalesce(vector, {_ZERO_VECTOR}) AS embedding
    FROM past_photos)"""

LABEL_VOCABULARY = (
    f"{WITH_PRODUCTS}, {_build_vocabulary_cte('past')} SELECT * FROM vocabulary"
)

LABEL_ENCODE = f"{WITH_PRODUCTS}, {_build_vocabulary_cte('past')} SELECT id, {_LABEL_ENCODING_EXPRS} FROM catalogue p"

_WITH_INDICATORS = f"""
WITH cells AS (
    {union("SELECT row_id, '@_' || @ AS name FROM weekly_panel WHERE @ IS NOT NULL", CATEGORICALS)}
), indicators AS (
    SELECT (row_number() OVER (ORDER BY name) - 1)::INT AS position, name FROM cells GROUP BY name
)"""

ONE_HOT_NAMES = f"{_WITH_INDICATORS} SELECT * FROM indicators"

ONE_HOT_INDICATORS = f"""{_WITH_INDICATORS}
SELECT row_id, {_RGB_CHANNEL_EXPRS}, (SELECT count(*) FROM indicators)::INT AS n_indicators,
    coalesce(positions, []) AS active
FROM weekly_panel LEFT JOIN (
    SELECT row_id, list(position ORDER BY position) AS positions
    FROM cells JOIN indicators USING (name) GROUP BY row_id
) USING (row_id)"""

DENSE_INDICATOR_TABLES = f"""{_WITH_INDICATORS}, records AS (
    SELECT 'panel' AS source, row_id AS record_id, color_rgb, [{expand_template("'@_' || @", CATEGORICALS)}] AS own
    FROM weekly_panel
    UNION ALL SELECT 'new', id, color_rgb, [{expand_template("'@_' || @", CATEGORICALS)}] FROM new_products
)
SELECT source, record_id, {_RGB_CHANNEL_EXPRS}, [list_contains(own, name)::INT FOR name IN names] AS indicators
FROM records, (SELECT coalesce(list(name ORDER BY position), []) AS names FROM indicators)"""

_TARGET_ENCODING_TEMPLATE = """(SELECT (coalesce(sum(d.demand), 0) + 10 * p.g) / (count(*) + 10)
    FROM donors d WHERE d.@ = p.@ AND d.fold IS DISTINCT FROM p.fold) AS @_target_enc"""

TARGET_ENCODE = f"""{WITH_PRODUCTS}, donors AS (SELECT *, 0 AS fold FROM past)
SELECT source, id, {expand_template(_TARGET_ENCODING_TEMPLATE, TARGET_ENCODED)}
FROM (SELECT *, NULL::INT AS fold, (SELECT avg(demand) FROM past) AS g FROM {_ALL_PRODUCTS}) p"""

TARGET_ENCODE_OUT_OF_FOLD = f"""{WITH_PRODUCTS}, donors AS (SELECT *, {FOLD_EXPR} AS fold FROM past)
SELECT id, fold, {expand_template(_TARGET_ENCODING_TEMPLATE, TARGET_ENCODED)}
FROM (SELECT *, (SELECT avg(demand) FROM donors WHERE fold <> own.fold) AS g FROM donors own) p"""

_ROBUST_SCALE_TEMPLATE = """(@ - (SELECT quantile_cont(@, 0.5) FROM fitted)) / (
    SELECT coalesce(nullif(quantile_cont(@, 0.75) - quantile_cont(@, 0.25), 0), 1) FROM fitted
) AS @_scaled"""
_SCALED_COLUMNS = [
    "price",
    "num_stores",
    "num_sizes",
    "life_cycle_length",
    "distribution_capacity",
]

ROBUST_SCALE = f"""{WITH_PRODUCTS},
products AS (SELECT *, num_stores::BIGINT * num_sizes AS distribution_capacity FROM {_ALL_PRODUCTS}),
fitted AS (FROM products WHERE source = 'past')
SELECT source, id, {expand_template(_ROBUST_SCALE_TEMPLATE, _SCALED_COLUMNS)} FROM products"""

TRAINING_FEATURES = _build_feature_query(
    "past_photos", "past_photos", "demand AS demand_total,"
)

CATALOGUE_FEATURES = _build_feature_query("new_photos", "past_photos", "")

HOLDOUT_FEATURES = _build_feature_query(
    "held_out", "training", "demand AS demand_total,"
)
