WITH parsed AS (
    SELECT
        *,
        translate(director_likes, '", ', '') AS digits,
        if(regexp_full_match(digits, '[0-9]{1,18}'), try_cast(digits AS BIGINT), NULL) AS number
    FROM films
),
filled AS (
    SELECT *, coalesce(number, mode(number ORDER BY number) OVER ()) AS x FROM parsed
)
SELECT
    film_id,
    director_likes,
    x AS director_likes_number,
    number IS NULL AS was_filled,
    CASE WHEN x IS NULL THEN NULL
        WHEN min(x) OVER () = max(x) OVER () THEN 0.5
        ELSE (x - min(x) OVER ())
            / (max(x) OVER () - min(x) OVER ())
    END AS normalized_director_likes
FROM filled
