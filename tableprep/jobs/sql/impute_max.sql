SELECT
    screening_id,
    coalesce(screen_no, max(screen_no) OVER ()) AS screen_no,
    coalesce(tickets_sold, max(tickets_sold) OVER ()) AS tickets_sold,
    coalesce(ticket_price, max(ticket_price) OVER ()) AS ticket_price,
    coalesce(
        if(isnan(snack_revenue), NULL, snack_revenue),
        max(if(isnan(snack_revenue), NULL, snack_revenue)) OVER (),
        snack_revenue
    ) AS snack_revenue,
    coalesce(
        if(isnan(occupancy), NULL, occupancy),
        max(if(isnan(occupancy), NULL, occupancy)) OVER (),
        occupancy
    ) AS occupancy,
    coalesce(
        if(isnan(booking_fee), NULL, booking_fee),
        max(if(isnan(booking_fee), NULL, booking_fee)) OVER (),
        booking_fee
    ) AS booking_fee,
    coalesce(refunds, max(refunds) OVER ()) AS refunds
FROM screenings
