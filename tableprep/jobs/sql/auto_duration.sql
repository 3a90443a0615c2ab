WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (run_id, film_id))::VARCHAR FROM film_runs)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
ratios AS (
    SELECT
        count(CASE WHEN regexp_full_match(
            trim(v, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(v, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(v, ' ') AS TIMESTAMP)
        END) / nullif(count(v), 0) AS parse_ratio
    FROM cells
    GROUP BY column_name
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
        END AS last_day
    FROM film_runs
)
SELECT
    * EXCLUDE (first_day, last_day),
    (SELECT count(*) >= 2 FROM ratios WHERE parse_ratio >= 0.9) AS duration_offered,
    (last_day::DATE - first_day::DATE)::INT AS start_date_end_date_duration
FROM parsed
