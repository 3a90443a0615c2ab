WITH texts AS (
    SELECT * EXCLUDE (run_id, film_id) FROM film_runs
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM texts)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    (SELECT count(*) FROM texts) - count(v) AS n_null,
    count(*) FILTER (regexp_matches(v, '[^a-zA-Z ]')) AS n_non_alpha
FROM (DESCRIBE FROM texts) LEFT JOIN cells USING (column_name)
GROUP BY column_name
