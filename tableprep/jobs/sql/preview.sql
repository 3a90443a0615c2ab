SELECT
    (row_number() OVER (ORDER BY film_id))::INT AS row_no,
    film_id,
    movie_title,
    title_date
FROM films
ORDER BY film_id
LIMIT 20
