WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(start_datetime, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(start_datetime, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(start_datetime, ' ') AS TIMESTAMP)
        END AS moment
    FROM film_runs
)
SELECT
    run_id,
    start_datetime,
    hour(moment)::INT AS start_datetime_hour_extracted,
    minute(moment)::INT AS start_datetime_minute_extracted,
    second(moment)::INT AS start_datetime_second_extracted
FROM parsed
