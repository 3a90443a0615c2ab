SELECT
    review_id,
    film_id,
    regexp_replace(body, '[^a-zA-Z ]', '', 'g') AS body
FROM reviews
WHERE body IS NOT NULL
