WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(paid_date, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(paid_date, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(paid_date, ' ') AS TIMESTAMP)
        END AS moment
    FROM film_runs
)
SELECT run_id, paid_date, day(moment)::INT AS paid_date_day_extracted FROM parsed
