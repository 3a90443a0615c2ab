WITH present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM films
),
gaps AS (
    SELECT column_name, n_rows, n_rows - n_present AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM present)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
),
thresholds AS (
    SELECT missing_ratio AS threshold FROM gaps WHERE n_rows > 0 UNION SELECT 0.8
)
SELECT
    threshold,
    (SELECT count(*) FROM gaps WHERE missing_ratio > threshold) AS n_dropped,
    count(*) AS n_kept,
    sum(n_missing)::BIGINT AS cells_to_fill,
    printf(
        'drops %d and keeps %d columns, leaving %d values to fill',
        (SELECT count(*) FROM gaps) - n_kept, n_kept, cells_to_fill
    ) AS reason
FROM thresholds JOIN gaps ON coalesce(missing_ratio, 0) <= threshold
GROUP BY threshold
