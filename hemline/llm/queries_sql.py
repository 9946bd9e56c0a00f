"""DuckDB reference queries for validating the corpus query columns that can be expressed in SQL."""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS passage
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(5) t(shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS word, unnest([
        CASE WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
        FOR i IN range(len(words))]) AS label
    FROM texts
)
SELECT doc_id, len(words) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""

SITE_RULE_MATCHES = r"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

SECRET_COUNTS = r"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(text,
        '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2)
        IF length(value) >= 8]) AS n_assign,
    len([value FOR value IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(value) >= 16]) AS n_access,
    len([value FOR value IN regexp_extract_all(text, '[0-9a-f]+') IF length(value) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""
