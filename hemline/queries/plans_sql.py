"""DuckDB SQL equivalents of the queries in ``plans``."""

_WITH_BLEND = """
WITH chosen AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name DESC)::INT AS plan_rank
    FROM (SELECT DISTINCT file_name FROM plan_lines WHERE file_name GLOB 'submission_*.csv')
    QUALIFY plan_rank <= 5
), entries AS (
    SELECT file_name, plan_rank, id, count(*) AS n,
        CASE WHEN count(DISTINCT production) = 1 THEN max(production) END AS vote
    FROM plan_lines JOIN chosen USING (file_name) GROUP BY ALL
), blended AS (
    SELECT id, (sum(vote) // nullif(count(vote), 0))::BIGINT AS production,
        count(vote)::INT AS n_plans
    FROM entries WHERE id IS NOT NULL GROUP BY id HAVING min(plan_rank) = 1
)"""

_SUMMARY_EXPRS = """file_name, count(*) AS n_rows, count(production) AS n_values,
    coalesce(sum(production), 0)::BIGINT AS total_units, min(production) AS min_units,
    max(production) AS max_units, avg(production) AS mean_units, median(production) AS median_units"""

FOLD_AVERAGE_PLAN = """
SELECT model_name, id, count(*)::INT AS n_folds,
    avg(greatest(CASE WHEN log_target THEN exp(raw_output) - 1 ELSE raw_output END, 0))
        AS mean_forecast,
    try_cast(trunc(mean_forecast) AS BIGINT) AS production
FROM (SELECT DISTINCT * FROM fold_forecasts WHERE isfinite(raw_output))
GROUP BY model_name, id"""

BLEND_PLANS = f"{_WITH_BLEND} SELECT * FROM blended"

BLEND_PREVIEW = f"{_WITH_BLEND} SELECT id, production FROM blended ORDER BY id LIMIT 10"

BLEND_SUMMARY = f"""{_WITH_BLEND}
SELECT {_SUMMARY_EXPRS}
FROM (SELECT file_name, production FROM plan_lines SEMI JOIN chosen USING (file_name)
    UNION ALL SELECT 'blend', production FROM blended)
GROUP BY file_name"""

PLAN_KEY_CHECK = f"""{_WITH_BLEND}
SELECT file_name, plan_rank, sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (e.id IS NULL), 0)::BIGINT AS n_null_ids, count(e.id) AS n_ids,
    count(e.id) FILTER (n > 1) AS n_repeated_ids,
    (SELECT count(*) FROM blended) - count(b.id) AS n_missing, count(e.id) - count(b.id) AS n_extra,
    count(b.id) = (SELECT count(*) FROM blended) AND n_extra = 0 AS same_ids
FROM entries e LEFT JOIN blended b ON e.id = b.id
GROUP BY file_name, plan_rank"""

PLAN_SUMMARY = f"SELECT {_SUMMARY_EXPRS} FROM plan_lines GROUP BY file_name"

PLAN_BY_CATEGORY = f"""{_WITH_BLEND}
SELECT coalesce(category, 'unknown') AS category, count(*) AS n_products,
    count(*) - count(production) AS n_unplanned, coalesce(sum(production), 0)::BIGINT AS total_units,
    coalesce(sum(production * price) FILTER (isfinite(price) AND price > 0), 0) AS shelf_value
FROM new_products LEFT JOIN blended USING (id)
GROUP BY 1"""
