SELECT * FROM film_runs WHERE end_date IS NOT NULL
