WITH present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM films
),
gaps AS (
    SELECT column_name, n_rows, n_rows - n_present AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM present)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
),
modes AS (
    SELECT
        if(avg((COLUMNS(*) IS NULL)::DOUBLE) > 0.8, NULL, mode(COLUMNS(*) ORDER BY COLUMNS(*)))
    FROM present
),
fills AS (
    SELECT
        column_name,
        column_name IN ('movie_title', 'director_likes', 'title_date', 'alt_title') AS is_text,
        if(is_text, NULL, try_cast(v AS DOUBLE)) AS fill_number,
        if(is_text, v, NULL) AS fill_text
    FROM (SELECT COLUMNS(* EXCLUDE (film_id))::VARCHAR FROM modes)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
filled AS (
    SELECT
        CASE WHEN avg((COLUMNS(*) IS NULL)::DOUBLE) OVER () <= 0.8
            THEN coalesce(COLUMNS(*), mode(COLUMNS(*) ORDER BY COLUMNS(*)) OVER ())
        END
    FROM present
),
numbers AS (
    SELECT * EXCLUDE (film_id, movie_title, director_likes, title_date, alt_title) FROM filled
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x FROM cells
),
figures AS (
    SELECT
        column_name,
        avg(x) AS mean,
        if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS stddev,
        min(x) AS min,
        max(x) AS max
    FROM finite
    GROUP BY column_name
)
SELECT
    column_name,
    coalesce(missing_ratio > 0.8, false) AS dropped,
    fill_number,
    fill_text,
    min,
    max,
    mean,
    stddev
FROM fills JOIN gaps USING (column_name) LEFT JOIN figures USING (column_name)
