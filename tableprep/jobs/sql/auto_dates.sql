WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(COLUMNS(* EXCLUDE (run_id, film_id)), ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(COLUMNS(* EXCLUDE (run_id, film_id)), ' ') NOT LIKE '0000%'
            THEN try_cast(trim(COLUMNS(* EXCLUDE (run_id, film_id)), ' ') AS TIMESTAMP)
        END AS "\0_moment"
    FROM film_runs
)
SELECT
    COLUMNS(lambda c: c NOT LIKE '%_moment'),
    if(count(city_moment) OVER () / count(city) OVER () >= 0.9,
        year(city_moment)::INT, NULL) AS city_year_extracted,
    if(count(zipcode_moment) OVER () / count(zipcode) OVER () >= 0.9,
        year(zipcode_moment)::INT, NULL) AS zipcode_year_extracted,
    if(count(start_date_moment) OVER () / count(start_date) OVER () >= 0.9,
        year(start_date_moment)::INT, NULL) AS start_date_year_extracted,
    if(count(start_datetime_moment) OVER () / count(start_datetime) OVER () >= 0.9,
        year(start_datetime_moment)::INT, NULL) AS start_datetime_year_extracted,
    if(count(end_date_moment) OVER () / count(end_date) OVER () >= 0.9,
        year(end_date_moment)::INT, NULL) AS end_date_year_extracted,
    if(count(agreed_moment) OVER () / count(agreed) OVER () >= 0.9,
        year(agreed_moment)::INT, NULL) AS agreed_year_extracted,
    if(count(paid_date_moment) OVER () / count(paid_date) OVER () >= 0.9,
        year(paid_date_moment)::INT, NULL) AS paid_date_year_extracted,
    if(count(update_note_moment) OVER () / count(update_note) OVER () >= 0.9,
        year(update_note_moment)::INT, NULL) AS update_note_year_extracted
FROM parsed
