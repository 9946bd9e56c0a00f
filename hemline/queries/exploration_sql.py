"""DuckDB reference SQL for the ``exploration`` queries."""

from hemline.queries.shared_sql import WITH_PRODUCTS, union
from hemline.schema import CATEGORICALS, TABLE_SCHEMAS

_KINDS = {"string": "text", "boolean": "boolean", "timestamp_ntz": "time"}

# One (label expressions, source subquery, kind) tuple per history and catalogue column.
_COLUMNS = [
    (
        f"'{table}' AS table_name, '{field.name}' AS column_name",
        f"(SELECT {field.name} AS v FROM {source})",
        (
            "key"
            if field.name in ("row_id", "id")
            else _KINDS.get(field.dataType.typeName(), "number")
        ),
    )
    for table, source in (("weekly_panel", "panel"), ("new_products", "catalogue"))
    for field in TABLE_SCHEMAS[table]
]

_LENGTHS = """count(*) FILTER (v = '') AS n_empty,
    min(length(v))::INT AS min_length, max(length(v))::INT AS max_length"""
_NO_LENGTHS = (
    "NULL::BIGINT AS n_empty, NULL::INT AS min_length, NULL::INT AS max_length"
)

PROFILE_COMPLETENESS = WITH_PRODUCTS + " UNION ALL ".join(
    f"""SELECT {label}, '{"number" if kind == "key" else kind}' AS kind, count(*) AS n_rows,
        count(*) - count(v) AS n_missing, avg((v IS NULL)::INT) AS missing_rate,
        {_LENGTHS if kind == "text" else _NO_LENGTHS} FROM {subquery}"""
    for label, subquery, kind in _COLUMNS
)

PROFILE_CARDINALITY = WITH_PRODUCTS + " UNION ALL ".join(
    f"SELECT {label}, count(DISTINCT v) AS n_distinct FROM {subquery}"
    for label, subquery, _ in _COLUMNS
)

PROFILE_NUMERIC = WITH_PRODUCTS + " UNION ALL ".join(
    f"""SELECT {label}, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_dev,
        min(v)::DOUBLE AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, max(v)::DOUBLE AS max_value FROM {subquery}"""
    for label, subquery, kind in _COLUMNS
    if kind == "number"
)

VALUE_COUNTS = union(
    """SELECT '@' AS column_name, @::VARCHAR AS level, count(*) AS n_rows
    FROM weekly_panel WHERE @ IS NOT NULL GROUP BY @""",
    ["category", "id_season"],
)

DEMAND_HISTOGRAM = f"""{WITH_PRODUCTS}, extent AS (
    SELECT min(weekly_demand) AS lo, max(weekly_demand) AS hi,
        CASE WHEN lo = hi THEN 1 ELSE ceil(log2(nullif(count(weekly_demand), 0))) + 1 END::INT AS k
    FROM panel
), bins AS (
    SELECT bin::INT AS bin, k, lo + (bin - 1) * (hi - lo) / k AS lower_edge,
        lo + bin * (hi - lo) / k AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, k)) AS bin FROM extent)
)
SELECT bin, lower_edge, upper_edge, count(weekly_demand) AS n_values
FROM bins LEFT JOIN panel
    ON (weekly_demand > lower_edge OR bin = 1) AND (weekly_demand <= upper_edge OR bin = k)
GROUP BY ALL"""

UNSEEN_LEVELS_REPORT = WITH_PRODUCTS + union(
    """SELECT '@' AS column_name, @ AS level, count(*) AS n_products,
        count(*) / (SELECT count(*) FROM catalogue) AS share
    FROM catalogue ANTI JOIN past USING (@) WHERE @ IS NOT NULL GROUP BY @""",
    CATEGORICALS,
)

_MEAN_DEMAND = "count(weekly_demand) AS n_values, avg(weekly_demand) AS mean_demand"

_WITH_DATES = f"""{WITH_PRODUCTS}, dated AS (
    SELECT *, new_year + (8 - isodow(new_year) + days)::INT AS week_date,
        new_year + (4 - isodow(new_year + 3) + days)::INT AS iso_week_date
    FROM (SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS new_year,
        CASE WHEN num_week_iso BETWEEN -99 AND 99 THEN 7 * (num_week_iso - 1) END AS days FROM panel)
    WHERE year(week_date) = year
)"""

SEASONAL_PROFILE = f"""{WITH_PRODUCTS}
SELECT num_week_iso, {_MEAN_DEMAND} FROM panel WHERE num_week_iso IS NOT NULL GROUP BY ALL"""

WEEKLY_MEAN_SERIES = (
    f"{_WITH_DATES} SELECT week_date, {_MEAN_DEMAND} FROM dated GROUP BY ALL"
)

CATEGORY_WEEKLY_SERIES = f"""{_WITH_DATES}
SELECT coalesce(category, 'unknown') AS category, week_date, {_MEAN_DEMAND} FROM dated GROUP BY ALL"""

PRODUCT_SERIES = f"""{_WITH_DATES}
SELECT row_id, id, week_date, iso_week_date,
    row_number() OVER (PARTITION BY id ORDER BY week_date, row_id) AS step, weekly_demand
FROM dated WHERE id IS NOT NULL"""

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report_table, count(*) AS n_rows FROM ({statement})"
    for name, statement in {
        "profile_completeness": PROFILE_COMPLETENESS,
        "profile_cardinality": PROFILE_CARDINALITY,
        "profile_numeric": PROFILE_NUMERIC,
        "value_counts": VALUE_COUNTS,
        "demand_histogram": DEMAND_HISTOGRAM,
        "seasonal_profile": SEASONAL_PROFILE,
        "weekly_mean_series": WEEKLY_MEAN_SERIES,
        "category_weekly_series": CATEGORY_WEEKLY_SERIES,
        "product_series": PRODUCT_SERIES,
    }.items()
)
