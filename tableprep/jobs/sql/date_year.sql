SELECT
    film_id,
    title_date,
    title_year,
    year(title_date)::INT AS title_date_year_extracted
FROM films
