WITH numbers AS (
    SELECT * EXCLUDE (film_id, movie_title, director_likes, title_date, alt_title)
    FROM (
        SELECT 'old' AS side, * FROM films
        UNION ALL SELECT 'new', * EXCLUDE (update_id, changed_at, received_at) FROM film_updates
    )
),
cells AS (
    FROM (SELECT side, COLUMNS(* EXCLUDE (side))::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (side))))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x, (v IS NULL OR isnan(v))::DOUBLE AS missing FROM cells
),
old AS (
    SELECT
        column_name,
        avg(missing) AS missing_ratio,
        avg(x) AS mean,
        min(x) AS min,
        max(x) AS max
    FROM finite
    WHERE side = 'old'
    GROUP BY column_name
)
SELECT
    column_name,
    any_value(old.missing_ratio) AS old_missing_ratio,
    avg(missing) AS new_missing_ratio,
    any_value(old.mean) AS old_mean,
    avg(x) AS new_mean,
    count(*) FILTER (x < old.min OR x > old.max) AS n_outside,
    coalesce(old_missing_ratio > 0.8, false)
        <> coalesce(new_missing_ratio > 0.8, false) AS drop_changed
FROM (DESCRIBE SELECT * EXCLUDE (side) FROM numbers)
LEFT JOIN old USING (column_name)
LEFT JOIN (FROM finite WHERE side = 'new') USING (column_name)
GROUP BY column_name
