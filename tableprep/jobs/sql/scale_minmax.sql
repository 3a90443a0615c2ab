WITH finite AS (
    SELECT
        *,
        if(isfinite(tickets_sold::DOUBLE), tickets_sold::DOUBLE, NULL) AS tickets,
        if(isfinite(ticket_price::DOUBLE), ticket_price::DOUBLE, NULL) AS price,
        if(isfinite(snack_revenue::DOUBLE), snack_revenue::DOUBLE, NULL) AS snacks,
        if(isfinite(booking_fee::DOUBLE), booking_fee::DOUBLE, NULL) AS fee
    FROM screenings
)
SELECT
    screening_id,
    tickets_sold,
    ticket_price,
    snack_revenue,
    booking_fee,
    CASE WHEN tickets IS NULL THEN NULL
        WHEN min(tickets) OVER () = max(tickets) OVER () THEN 0.5
        ELSE (tickets - min(tickets) OVER ())
            / (max(tickets) OVER () - min(tickets) OVER ())
    END AS normalized_tickets_sold,
    CASE WHEN price IS NULL THEN NULL
        WHEN min(price) OVER () = max(price) OVER () THEN 0.5
        ELSE (price - min(price) OVER ())
            / (max(price) OVER () - min(price) OVER ())
    END AS normalized_ticket_price,
    CASE WHEN snacks IS NULL THEN NULL
        WHEN min(snacks) OVER () = max(snacks) OVER () THEN 0
        ELSE -1 + 2 * (snacks - min(snacks) OVER ())
            / (max(snacks) OVER () - min(snacks) OVER ())
    END AS normalized_snack_revenue,
    CASE WHEN fee IS NULL THEN NULL
        WHEN min(fee) OVER () = max(fee) OVER () THEN 4
        ELSE 2 + 4 * (fee - min(fee) OVER ())
            / (max(fee) OVER () - min(fee) OVER ())
    END AS normalized_booking_fee
FROM finite
