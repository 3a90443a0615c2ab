SELECT
    screening_id,
    film_id,
    venue_id,
    screen_no,
    tickets_sold,
    ticket_price,
    snack_revenue,
    occupancy,
    booking_fee,
    refunds
FROM screenings
