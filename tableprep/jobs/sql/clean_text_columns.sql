SELECT
    review_id,
    author,
    regexp_replace(headline, '[^a-zA-Z ]', '', 'g') AS headline,
    regexp_replace(body, '[^a-zA-Z ]', '', 'g') AS body
FROM reviews
WHERE author IS NOT NULL AND headline IS NOT NULL
