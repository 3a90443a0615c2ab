WITH present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM films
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
cells AS (
    FROM (SELECT film_id, COLUMNS(* EXCLUDE (film_id))::VARCHAR FROM present)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (film_id))))
),
titles AS (
    SELECT film_id, coalesce(movie_title, (SELECT movie_title FROM modes)) AS title FROM films
)
SELECT film_id, column_name, 'fill' AS step, NULL AS old_text, fill_text AS new_text,
    fill_number AS new_number
FROM cells JOIN fills USING (column_name)
WHERE v IS NULL AND (fill_text IS NOT NULL OR fill_number IS NOT NULL)
UNION ALL
SELECT film_id, 'movie_title', 'strip', title, regexp_replace(title, '[^a-zA-Z ]', '', 'g'), NULL
FROM titles
WHERE regexp_matches(title, '[^a-zA-Z ]')
