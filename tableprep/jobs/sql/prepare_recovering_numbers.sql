-- Holds for tables in which the titles are not numbers.
WITH parsed AS (
    SELECT
        *,
        regexp_replace(director_likes, '[", ]', '', 'g') AS digits,
        if(regexp_full_match(digits, '[0-9]{1,18}'), try_cast(digits AS BIGINT), NULL) AS number
    FROM films
),
present AS (
    SELECT * EXCLUDE (digits, number) REPLACE (
        if(count(number) OVER () / count(director_likes) OVER () >= 0.9, number, NULL)
            AS director_likes,
        if(isnan(score), NULL, score) AS score
    )
    FROM parsed
),
filled AS (
    SELECT
        CASE WHEN avg((COLUMNS(*) IS NULL)::DOUBLE) OVER () <= 0.8
            THEN coalesce(COLUMNS(*), mode(COLUMNS(*) ORDER BY COLUMNS(*)) OVER ())
        END
    FROM present
),
cleaned AS (
    SELECT
        * REPLACE (
            regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title,
            regexp_replace(alt_title, '[^a-zA-Z ]', '', 'g') AS alt_title
        ),
        year(title_date)::INT AS title_date_year_extracted
    FROM filled
),
finite AS (
    SELECT
        *,
        nullif(
            nullif(
                COLUMNS(* EXCLUDE (film_id, movie_title, title_date, alt_title))::DOUBLE,
                'inf'::DOUBLE
            ),
            '-inf'::DOUBLE
        ) AS "x_\0"
    FROM cleaned
)
SELECT
    COLUMNS(lambda c: NOT starts_with(c, 'x_')),
    CASE WHEN min(COLUMNS('^x_(.*)')) OVER () = max(COLUMNS('^x_(.*)')) OVER () THEN NULL
        WHEN bool_and(COLUMNS('^x_(.*)') BETWEEN 0 AND 1) OVER () THEN NULL
        WHEN greatest(
            max(COLUMNS('^x_(.*)')) OVER () - avg(COLUMNS('^x_(.*)')) OVER (),
            avg(COLUMNS('^x_(.*)')) OVER () - min(COLUMNS('^x_(.*)')) OVER ()
        ) > 3 * stddev_samp(COLUMNS('^x_(.*)')) OVER ()
        THEN (COLUMNS('^x_(.*)') - avg(COLUMNS('^x_(.*)')) OVER ())
            / stddev_samp(COLUMNS('^x_(.*)')) OVER ()
        ELSE (COLUMNS('^x_(.*)') - min(COLUMNS('^x_(.*)')) OVER ())
            / (max(COLUMNS('^x_(.*)')) OVER () - min(COLUMNS('^x_(.*)')) OVER ())
    END AS "normalized_\1"
FROM finite
