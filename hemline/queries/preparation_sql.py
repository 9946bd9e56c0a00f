"""DuckDB SQL equivalents of the queries in ``preparation``."""

from pyspark.sql.types import StructType

from hemline.queries.shared_sql import WITH_PRODUCTS, parse_date, expand_template, union
from hemline.schema import ATTRIBUTES, CATALOGUE_EXPORT, HISTORY_EXPORT


def _build_line_validation_query(
    table: str, schema: StructType, decimal_separator: str, trim_chars: str
) -> str:
    """Build a query that parses CSV lines into ``schema`` and adds a validation status, ``verdict``."""
    field_pattern = '"(?:[^"]|"")*"(?:[^;"][^;]*)?|[^;"][^;]*|'
    quoted_pattern = '^"((?:[^"]|"")*)"'
    type_patterns = {
        "bigint": "-?[0-9]+",
        "int": "-?[0-9]+",
        "double": f"-?[0-9]+([{decimal_separator}][0-9]+)?",
        "boolean": "(?i)true|false",
    }
    select_exprs, parse_error_conditions = [], []
    for field in schema:
        raw_expr = f"fields[list_position(names, '{field.name}')]"
        data_type = field.dataType.simpleString()
        if data_type == "string":
            select_exprs.append(f"{raw_expr} AS {field.name}")
            continue
        cast_expr = f"try_cast(replace({raw_expr}, ',', '.') AS {data_type})"
        select_exprs.append(
            f"CASE WHEN regexp_full_match({raw_expr}, '{type_patterns[data_type]}') THEN {cast_expr} END"
            f" AS {field.name}"
        )
        parse_error_conditions.append(
            f"({raw_expr} IS NOT NULL AND {field.name} IS NULL)"
        )
    return rf"""
    WITH lines AS (
        SELECT *, regexp_replace(line_text, '^\x{{FEFF}}', '') AS bare,
            CASE WHEN line_no = 1 THEN bare ELSE line_text END || ';' AS closed FROM {table}
    ), split AS (
        SELECT *, CASE WHEN regexp_full_match(closed, '(?:(?:{field_pattern});)*') THEN list_transform(
            regexp_extract_all(closed, '({field_pattern});', 1), lambda f: nullif(nullif(trim(
                CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '{quoted_pattern}', 1), '""', '"')
                    || regexp_replace(f, '{quoted_pattern}', '') ELSE f END,
                '{trim_chars}'), ''), 'NA')) END AS fields
        FROM lines
    ), headers AS (
        SELECT file_name, bare AS header, list_transform(fields, lambda f: lower(f)) AS names
        FROM split WHERE line_no = 1
    )
    SELECT *, CASE WHEN line_no = 1 OR line_text = '' OR bare = header THEN 'skipped'
        WHEN NOT coalesce(len(fields) = len(names), false) THEN 'malformed'
        WHEN {" OR ".join(parse_error_conditions)} THEN 'bad_value'
        WHEN id IS NULL THEN 'no_id' ELSE 'accepted' END AS verdict
    FROM (SELECT *, {", ".join(select_exprs)} FROM split LEFT JOIN headers USING (file_name))"""


_HISTORY_LINES = _build_line_validation_query(
    "panel_csv_lines", HISTORY_EXPORT, ",", ""
)
_CATALOGUE_LINES = _build_line_validation_query(
    "catalogue_csv_lines", CATALOGUE_EXPORT, ".", " \t"
)

INGEST_PANEL_CSV = f"""
SELECT file_name, {expand_template("@", HISTORY_EXPORT.names)}
FROM ({_HISTORY_LINES}) WHERE verdict = 'accepted'"""

INGEST_CATALOGUE_CSV = f"""
SELECT file_name, {expand_template("@", CATALOGUE_EXPORT.names)}
FROM ({_CATALOGUE_LINES}) WHERE verdict = 'accepted'"""

_LINE_STATUSES = ["skipped", "malformed", "bad_value", "no_id", "accepted"]

CSV_REJECT_REPORT = f"""
SELECT source, file_name, count(*) AS n_lines,
    {expand_template("count(*) FILTER (verdict = '@') AS n_@", _LINE_STATUSES)}
FROM (SELECT 'panel' AS source, file_name, verdict FROM ({_HISTORY_LINES})
    UNION ALL SELECT 'catalogue', file_name, verdict FROM ({_CATALOGUE_LINES}))
GROUP BY ALL"""

PANEL_CONSISTENCY_AUDIT = f"""{WITH_PRODUCTS}
SELECT id, count(*) AS n_rows, count(*) FILTER (NOT is_dated) AS n_undated,
    count(DISTINCT (year, num_week_iso)) FILTER (is_dated) AS n_weeks,
    n_rows - n_undated - n_weeks AS n_surplus,
    count(*) FILTER (weekly_demand IS NULL) AS n_null_demand,
    count(*) FILTER (weekly_demand < 0) AS n_negative_demand,
    list_filter([{expand_template("CASE WHEN count(DISTINCT @) > 1 THEN '@' END", sorted(ATTRIBUTES))}],
        lambda name: name IS NOT NULL) AS changing_attributes
FROM (SELECT *, coalesce(year IS NOT NULL AND num_week_iso BETWEEN 1 AND 53, false) AS is_dated
    FROM panel WHERE id IS NOT NULL)
GROUP BY id"""

ROWS_MISSING_SHAPE = f"""{WITH_PRODUCTS}
SELECT row_id, id, category, family, length_type, silhouette_type, year, num_week_iso, weekly_demand
FROM panel WHERE length_type IS NULL OR silhouette_type IS NULL"""

PRODUCT_NULL_MASK = f"""{WITH_PRODUCTS}
SELECT id, {expand_template("@ IS NULL AS @_missing", ATTRIBUTES)},
    {expand_template("(@ IS NULL)::INT", ATTRIBUTES, " + ")} AS n_missing
FROM past"""

_IMPUTED_COLUMNS = ["print_type", "length_type", "silhouette_type"]
_MODE_TEMPLATE = "(SELECT @ FROM weekly_panel WHERE @ IS NOT NULL GROUP BY @ ORDER BY -count(*), @ LIMIT 1)"

IMPUTE_FITTED_MODES = f"""
SELECT source, record_id, {expand_template(f"coalesce(r.@, {_MODE_TEMPLATE}) AS @", _IMPUTED_COLUMNS)},
    {expand_template(f"(r.@ IS NULL AND {_MODE_TEMPLATE} IS NOT NULL)::INT", _IMPUTED_COLUMNS, " + ")} AS n_filled
FROM (SELECT 'panel' AS source, row_id AS record_id, {expand_template("@", _IMPUTED_COLUMNS)} FROM weekly_panel
    UNION ALL SELECT 'new', id, {expand_template("@", _IMPUTED_COLUMNS)} FROM new_products) r"""

DROP_SPARSE_COLUMNS = WITH_PRODUCTS + union(
    """SELECT '@' AS column_name, avg((@ IS NULL)::INT) AS panel_null_rate,
        (SELECT avg((@ IS NULL)::INT) FROM catalogue) AS new_null_rate,
        coalesce(panel_null_rate > 0.3, false) AS dropped FROM panel""",
    ATTRIBUTES,
)

_CLEAN_ATTRIBUTES = f"""id_season, aggregated_family, family, category, fabric, color_name, color_rgb,
    image_embedding, coalesce(length_type, 'Standard') AS length_type,
    coalesce(silhouette_type, 'Straight') AS silhouette_type,
    coalesce(print_type, 'Sin Estampado') AS print_type, moment,
    {parse_date("phase_in")} AS phase_in, {parse_date("phase_out")} AS phase_out,
    life_cycle_length, num_stores, num_sizes, extended_sizes, price"""

CLEAN_PANEL_EXPORT = f"""{WITH_PRODUCTS}
SELECT * EXCLUDE (image_embedding) FROM (
    SELECT row_id, id, {_CLEAN_ATTRIBUTES},
        CASE WHEN weekly_demand < 0 THEN 0 ELSE weekly_demand END AS weekly_demand FROM panel)"""

CLEAN_CATALOGUE_EXPORT = (
    f"{WITH_PRODUCTS} SELECT id, {_CLEAN_ATTRIBUTES} FROM catalogue"
)

CLEAN_CATALOGUE_RELOAD = CLEAN_CATALOGUE_EXPORT
