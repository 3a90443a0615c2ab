SELECT
    film_id,
    regexp_replace(movie_title, '[^\p{L}\p{M}\p{Nd} ]', '', 'g') AS movie_title
FROM films
