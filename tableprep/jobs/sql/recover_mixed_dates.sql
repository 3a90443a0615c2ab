WITH listed AS (
    SELECT
        run_id,
        [start_date, start_datetime, end_date, agreed, paid_date] AS texts,
        list_transform(texts, lambda text: regexp_extract(
            trim(text, ' ')
                .regexp_replace('^(\d\d)/(\d\d)/(\d{4})($|[ T])', '\3-\2-\1\4')
                .regexp_replace('^(\d{4})(\d\d)(\d\d)($|[ T])', '\1-\2-\3\4'),
            '^(\d{4}-\d\d?-\d\d?)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)'
                || '(?:Z|([-+])((?:[01]\d|2[0-3]):[0-5]\d))?)?$',
            ['day', 'time', 'sign', 'shift']
        )) AS parts
    FROM film_runs
),
parsed AS (
    SELECT
        run_id,
        texts,
        list_transform(parts, lambda p:
            if(p.day LIKE '0000%', NULL, try_cast(trim(p.day || ' ' || p.time) AS TIMESTAMP))
            + to_minutes(coalesce(
                if(p.sign = '-', 1, -1)
                    * (60 * try_cast(p.shift[:2] AS INT) + try_cast(p.shift[4:] AS INT)),
                0
            ))
        ) AS times
    FROM listed
)
SELECT
    run_id,
    times[1] AS start_date_parsed,
    times[2] AS start_datetime_parsed,
    times[3] AS end_date_parsed,
    times[4] AS agreed_parsed,
    times[5] AS paid_date_parsed,
    (list_count(texts) - list_count(times))::INT AS n_unread,
    hour(times[2])::INT AS start_datetime_hour_extracted,
    (times[3]::DATE - times[1]::DATE)::INT AS start_date_end_date_duration
FROM parsed
