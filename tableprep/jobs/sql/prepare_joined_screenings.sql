WITH filled AS (
    SELECT
        screening_id,
        film_id,
        venue_id,
        regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title,
        coalesce(budget, mode(budget ORDER BY budget) OVER ()) AS budget,
        coalesce(seats, mode(seats ORDER BY seats) OVER ()) AS seats,
        coalesce(tickets_sold, mode(tickets_sold ORDER BY tickets_sold) OVER ()) AS tickets_sold,
        (starts_at::DATE - title_date)::INT AS title_date_starts_at_duration
    FROM screenings LEFT JOIN films USING (film_id) LEFT JOIN venues USING (venue_id)
)
SELECT
    *,
    CASE WHEN budget::DOUBLE IS NULL THEN NULL
        WHEN min(budget::DOUBLE) OVER () = max(budget::DOUBLE) OVER () THEN 0.5
        ELSE (budget::DOUBLE - min(budget::DOUBLE) OVER ())
            / (max(budget::DOUBLE) OVER () - min(budget::DOUBLE) OVER ())
    END AS normalized_budget
FROM filled
