WITH texts AS (
    SELECT author, headline, body, lang, verdict, page_url FROM reviews
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM texts)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
profile AS (
    SELECT
        column_name,
        (SELECT count(*) FROM texts) - count(v) AS n_null,
        count(*) FILTER (regexp_matches(v, '[^a-zA-Z ]')) AS n_non_alpha
    FROM (DESCRIBE FROM texts) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT
    *,
    CASE WHEN n_null > 0 AND n_non_alpha > 0 THEN 'both'
        WHEN n_null > 0 THEN 'drop_nulls'
        WHEN n_non_alpha > 0 THEN 'strip'
        ELSE 'none'
    END AS action,
    if(action = 'none', 'it is complete and clean', printf(
        '%d rows are null and %d hold characters that are not kept', n_null, n_non_alpha
    )) AS reason
FROM profile
