SELECT
    review_id,
    posted_at,
    if(headline IS NULL OR body IS NULL, 'removed', 'cleaned') AS destination,
    if(destination = 'removed', headline, regexp_replace(headline, '[^a-zA-Z ]', '', 'g'))
        AS headline,
    if(destination = 'removed', body, regexp_replace(body, '[^a-zA-Z ]', '', 'g'))
        AS body
FROM reviews
