WITH numbers AS (
    SELECT COLUMNS(lambda c: c < 'q086' OR c LIKE '%_id') FROM viewer_surveys
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x FROM cells
),
profile AS (
    SELECT
        column_name,
        count(x) AS n,
        avg(x) AS mean,
        if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS stddev,
        min(x) AS min,
        max(x) AS max
    FROM (DESCRIBE FROM numbers) LEFT JOIN finite USING (column_name)
    GROUP BY column_name
),
advised AS (
    SELECT
        *,
        CASE WHEN regexp_matches(column_name, '(^id|_id|key)$')
                THEN ['none', 'it is named like an identifier']
            WHEN n = 0 THEN ['none', 'it has no values']
            WHEN min = max THEN ['none', 'all its values are equal']
            WHEN min >= 0 AND max <= 1 THEN ['none', 'it already lies between 0 and 1']
            WHEN max - mean > 3 * stddev OR mean - min > 3 * stddev
                THEN ['zscore', 'it has outliers beyond 3 standard deviations']
            ELSE ['minmax', 'all its values lie within 3 standard deviations']
        END AS advice
    FROM profile
)
SELECT * EXCLUDE (advice), advice[1] AS action, advice[2] AS reason FROM advised
