WITH numbers AS (
    SELECT * EXCLUDE (film_id, movie_title, director_likes, title_date, alt_title) FROM films
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x FROM cells
),
fills AS (
    SELECT
        column_name,
        unnest(['none', 'min', 'max', 'mode']) AS strategy,
        unnest([NULL, min(x), max(x), mode(x ORDER BY x)]) AS fill_value
    FROM (DESCRIBE FROM numbers) LEFT JOIN finite USING (column_name)
    GROUP BY column_name
),
filled AS (
    SELECT
        fills.*,
        finite.x AS observed,
        if(finite.column_name IS NULL, NULL, coalesce(finite.x, fill_value)) AS x
    FROM fills LEFT JOIN finite ON fills.column_name = finite.column_name
)
SELECT
    column_name,
    strategy,
    any_value(fill_value) AS fill_value,
    count(x) - count(observed) AS n_filled,
    avg(x) AS mean,
    if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS stddev
FROM filled
GROUP BY column_name, strategy
