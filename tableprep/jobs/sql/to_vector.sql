SELECT
    film_id,
    gross,
    score,
    if(gross IS NULL, NULL, [gross::DOUBLE]) AS gross_vector,
    if(NOT isnan(score), [score], NULL) AS score_vector
FROM films
