WITH data AS (
    SELECT * FROM film_csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
records AS (
    SELECT
        file_name,
        line_text,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
        ) AS f
    FROM data
),
digits AS (
    SELECT
        *,
        list_transform(f, lambda v: if(regexp_full_match(v, '[+-]?[0-9]+'), v, NULL)) AS whole
    FROM records
),
typed AS (
    SELECT
        try_cast(whole[1] AS BIGINT) AS film_id,
        f[2] AS movie_title,
        try_cast(whole[3] AS INT) AS num_critic_for_reviews,
        try_cast(whole[4] AS INT) AS duration,
        f[5] AS director_likes,
        try_cast(whole[6] AS INT) AS actor_3_likes,
        try_cast(whole[7] AS INT) AS actor_1_likes,
        try_cast(whole[8] AS BIGINT) AS gross,
        try_cast(whole[9] AS INT) AS num_voted_users,
        try_cast(whole[10] AS INT) AS cast_total_likes,
        try_cast(whole[11] AS INT) AS facenumber_in_poster,
        try_cast(whole[12] AS INT) AS num_user_for_reviews,
        try_cast(whole[13] AS INT) AS budget,
        CASE WHEN regexp_full_match(f[14], '\d{4}-\d\d-\d\d') AND f[14] NOT LIKE '0000%'
            THEN try_cast(f[14] AS DATE)
        END AS title_date,
        try_cast(whole[15] AS INT) AS actor_2_likes,
        if(regexp_full_match(f[16], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'),
            try_cast(f[16] AS DOUBLE), NULL) AS score,
        try_cast(whole[17] AS INT) AS title_year,
        f[18] AS alt_title
    FROM digits
),
present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM typed
),
filled AS (
    SELECT
        CASE WHEN avg((COLUMNS(*) IS NULL)::DOUBLE) OVER () <= 0.8
            THEN coalesce(COLUMNS(*), mode(COLUMNS(*) ORDER BY COLUMNS(*)) OVER ())
        END
    FROM present
)
SELECT
    * REPLACE (regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title),
    year(title_date)::INT AS title_date_year_extracted,
    CASE WHEN budget::DOUBLE IS NULL THEN NULL
        WHEN min(budget::DOUBLE) OVER () = max(budget::DOUBLE) OVER () THEN 0.5
        ELSE (budget::DOUBLE - min(budget::DOUBLE) OVER ())
            / (max(budget::DOUBLE) OVER () - min(budget::DOUBLE) OVER ())
    END AS normalized_budget,
    CASE WHEN gross::DOUBLE IS NULL THEN NULL
        WHEN min(gross::DOUBLE) OVER () = max(gross::DOUBLE) OVER () THEN 0.5
        ELSE (gross::DOUBLE - min(gross::DOUBLE) OVER ())
            / (max(gross::DOUBLE) OVER () - min(gross::DOUBLE) OVER ())
    END AS normalized_gross
FROM filled
