WITH newest AS (
    FROM (FROM films UNION ALL BY NAME FROM film_updates)
    QUALIFY row_number() OVER (
        PARTITION BY film_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
),
present AS (
    SELECT * EXCLUDE (film_id, update_id, changed_at, received_at)
        REPLACE (if(isnan(score), NULL, score) AS score)
    FROM newest
),
gaps AS (
    SELECT column_name, n_rows, n_rows - n_present AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM present)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT
    *,
    CASE WHEN missing_ratio > 0.8 THEN 'drop' WHEN n_missing > 0 THEN 'impute' ELSE 'none'
    END AS action
FROM gaps
