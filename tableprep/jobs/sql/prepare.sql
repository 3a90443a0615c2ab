WITH filled AS (
    SELECT
        run_id,
        film_id,
        CASE WHEN avg((COLUMNS('[^d]$|agreed') IS NULL)::DOUBLE) OVER () <= 0.8
            THEN coalesce(
                COLUMNS('[^d]$|agreed'),
                mode(COLUMNS('[^d]$|agreed') ORDER BY COLUMNS('[^d]$|agreed')) OVER ()
            )
        END
    FROM film_runs
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(start_date, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(start_date, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(start_date, ' ') AS TIMESTAMP)
        END AS first_day,
        CASE WHEN regexp_full_match(
            trim(end_date, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(end_date, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(end_date, ' ') AS TIMESTAMP)
        END AS last_day,
        last_day::DATE - first_day::DATE AS days
    FROM filled
)
SELECT
    * EXCLUDE (first_day, last_day, days)
        REPLACE (regexp_replace(city, '[^a-zA-Z ]', '', 'g') AS city),
    days::INT AS start_date_end_date_duration,
    CASE WHEN days IS NULL THEN NULL
        WHEN min(days) OVER () = max(days) OVER () THEN 0
        ELSE (days - avg(days) OVER ()) / stddev_samp(days) OVER ()
    END AS normalized_start_date_end_date_duration
FROM parsed
