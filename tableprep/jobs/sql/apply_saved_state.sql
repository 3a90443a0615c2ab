WITH versions AS (
    SELECT NULL AS update_id, * FROM films
    UNION ALL SELECT * EXCLUDE (changed_at, received_at) FROM film_updates
),
present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM versions
),
filled AS (
    SELECT
        update_id,
        if(
            avg((COLUMNS(* EXCLUDE (update_id)) IS NULL)::DOUBLE)
                FILTER (update_id IS NULL) OVER () > 0.8,
            NULL,
            coalesce(
                COLUMNS(* EXCLUDE (update_id)),
                mode(COLUMNS(* EXCLUDE (update_id)) ORDER BY COLUMNS(* EXCLUDE (update_id)))
                    FILTER (update_id IS NULL) OVER ()
            )
        )
    FROM present
),
fitted AS (
    SELECT
        min(budget)::DOUBLE AS low,
        max(budget)::DOUBLE AS high,
        min(gross) = max(gross) AS constant,
        avg(gross) AS mean,
        stddev_samp(gross) AS sd
    FROM filled
    WHERE update_id IS NULL
)
SELECT
    * REPLACE (regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title),
    year(title_date)::INT AS title_date_year_extracted,
    (SELECT CASE WHEN budget IS NULL THEN NULL WHEN low = high THEN 0.5
        ELSE (budget - low) / (high - low) END FROM fitted) AS normalized_budget,
    (SELECT CASE WHEN gross IS NULL THEN NULL WHEN constant THEN 0
        ELSE (gross - mean) / sd END FROM fitted) AS normalized_gross
FROM filled
WHERE update_id IS NOT NULL
