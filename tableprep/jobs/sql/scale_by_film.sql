WITH finite AS (
    SELECT
        *,
        tickets_sold::DOUBLE AS tickets,
        if(isfinite(snack_revenue::DOUBLE), snack_revenue::DOUBLE, NULL) AS snacks
    FROM screenings
)
SELECT
    screening_id,
    film_id,
    CASE WHEN tickets IS NULL THEN NULL
        WHEN min(tickets) OVER film = max(tickets) OVER film THEN 0
        ELSE (tickets - avg(tickets) OVER film) / stddev_samp(tickets) OVER film
    END AS normalized_tickets_sold,
    CASE WHEN snacks IS NULL THEN NULL
        WHEN min(snacks) OVER film = max(snacks) OVER film THEN 0.5
        ELSE (snacks - min(snacks) OVER film)
            / (max(snacks) OVER film - min(snacks) OVER film)
    END AS normalized_snack_revenue
FROM finite
WINDOW film AS (PARTITION BY film_id)
