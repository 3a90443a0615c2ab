SELECT
    review_id,
    regexp_replace(author, '[^a-zA-Z ]', '', 'g') AS author,
    regexp_replace(headline, '[^a-zA-Z ]', '', 'g') AS headline,
    regexp_replace(body, '[^a-zA-Z ]', '', 'g') AS body,
    regexp_replace(lang, '[^a-zA-Z ]', '', 'g') AS lang,
    regexp_replace(verdict, '[^a-zA-Z ]', '', 'g') AS verdict,
    page_url
FROM reviews
WHERE COLUMNS(['author', 'headline', 'body', 'lang', 'verdict']) IS NOT NULL
