WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
)
SELECT
    min(screening_id) AS screening_id_min, max(screening_id) AS screening_id_max,
    min(film_id) AS film_id_min, max(film_id) AS film_id_max,
    min(venue_id) AS venue_id_min, max(venue_id) AS venue_id_max,
    min(screen_no) AS screen_no_min, max(screen_no) AS screen_no_max,
    min(tickets_sold) AS tickets_sold_min, max(tickets_sold) AS tickets_sold_max,
    min(ticket_price) AS ticket_price_min, max(ticket_price) AS ticket_price_max,
    min(snack_revenue) AS snack_revenue_min, max(snack_revenue) AS snack_revenue_max,
    min(occupancy) AS occupancy_min, max(occupancy) AS occupancy_max,
    min(booking_fee) AS booking_fee_min, max(booking_fee) AS booking_fee_max,
    min(refunds) AS refunds_min, max(refunds) AS refunds_max
FROM present
