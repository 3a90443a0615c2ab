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
        file_name,
        line_text,
        f,
        try_cast(whole[1] AS BIGINT) AS film_id,
        f[2] AS movie_title,
        try_cast(whole[3] AS INT) AS num_critic_for_reviews,
        try_cast(whole[4] AS INT) AS duration,
        try_cast(whole[5] AS INT) AS director_likes,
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
checked AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){18}') AS shaped,
        CASE
            WHEN f[1] IS NOT NULL AND film_id IS NULL THEN 'film_id'
            WHEN f[3] IS NOT NULL AND num_critic_for_reviews IS NULL THEN 'num_critic_for_reviews'
            WHEN f[4] IS NOT NULL AND duration IS NULL THEN 'duration'
            WHEN f[5] IS NOT NULL AND director_likes IS NULL THEN 'director_likes'
            WHEN f[6] IS NOT NULL AND actor_3_likes IS NULL THEN 'actor_3_likes'
            WHEN f[7] IS NOT NULL AND actor_1_likes IS NULL THEN 'actor_1_likes'
            WHEN f[8] IS NOT NULL AND gross IS NULL THEN 'gross'
            WHEN f[9] IS NOT NULL AND num_voted_users IS NULL THEN 'num_voted_users'
            WHEN f[10] IS NOT NULL AND cast_total_likes IS NULL THEN 'cast_total_likes'
            WHEN f[11] IS NOT NULL AND facenumber_in_poster IS NULL THEN 'facenumber_in_poster'
            WHEN f[12] IS NOT NULL AND num_user_for_reviews IS NULL THEN 'num_user_for_reviews'
            WHEN f[13] IS NOT NULL AND budget IS NULL THEN 'budget'
            WHEN f[14] IS NOT NULL AND title_date IS NULL THEN 'title_date'
            WHEN f[15] IS NOT NULL AND actor_2_likes IS NULL THEN 'actor_2_likes'
            WHEN f[16] IS NOT NULL AND score IS NULL THEN 'score'
            WHEN f[17] IS NOT NULL AND title_year IS NULL THEN 'title_year'
        END AS misfit
    FROM typed
)
SELECT
    file_name,
    line_text,
    CASE WHEN NOT shaped THEN 'bad_shape' WHEN misfit IS NULL THEN 'loaded' ELSE 'bad_type'
    END AS outcome,
    if(shaped, misfit, NULL) AS bad_column
FROM checked
