WITH present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM films
),
modes AS (
    SELECT mode(COLUMNS(*) ORDER BY COLUMNS(*)) FROM present
),
fitted AS (
    SELECT min(budget)::DOUBLE AS low, max(budget)::DOUBLE AS high FROM films
),
newest AS (
    FROM (FROM films UNION ALL BY NAME FROM film_updates)
    QUALIFY row_number() OVER (
        PARTITION BY film_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
),
latest AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM newest
),
filled AS (
    SELECT
        film_id,
        update_id,
        coalesce(movie_title, (SELECT m.movie_title FROM modes AS m)) AS movie_title,
        coalesce(title_date, (SELECT m.title_date FROM modes AS m)) AS title_date,
        coalesce(duration, (SELECT m.duration FROM modes AS m)) AS duration,
        coalesce(budget, (SELECT m.budget FROM modes AS m)) AS budget,
        coalesce(score, (SELECT m.score FROM modes AS m)) AS score
    FROM latest
)
SELECT
    * REPLACE (regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title),
    year(title_date)::INT AS title_date_year_extracted,
    (SELECT CASE WHEN budget IS NULL THEN NULL WHEN low = high THEN 0.5
        ELSE (budget - low) / (high - low) END FROM fitted) AS normalized_budget
FROM filled
