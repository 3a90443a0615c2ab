WITH texts AS (
    SELECT author, headline, body, lang, verdict, page_url FROM reviews
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM texts)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
cleaned AS (
    SELECT *, regexp_replace(v, '[^a-zA-Z ]', '', 'g') AS stripped FROM cells
)
SELECT
    column_name,
    (SELECT count(*) FROM texts) - count(v) AS n_null,
    count(*) FILTER (v <> stripped) AS n_changed,
    count(*) FILTER (v <> stripped AND NOT regexp_matches(v, '[a-zA-Z]')) AS n_emptied,
    coalesce(sum(length(v) - length(stripped)), 0)::BIGINT AS chars_removed,
    count(DISTINCT v) AS distinct_before,
    count(DISTINCT stripped) AS distinct_after
FROM (DESCRIBE FROM texts) LEFT JOIN cleaned USING (column_name)
GROUP BY column_name
