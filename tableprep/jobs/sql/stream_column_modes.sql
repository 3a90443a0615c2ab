WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
),
modes AS (
    SELECT mode(COLUMNS(*) ORDER BY COLUMNS(*)) FROM present
)
SELECT
    (SELECT count(*) FROM present) AS n_rows,
    screen_no,
    (SELECT count(*) FROM present WHERE screen_no = modes.screen_no) AS screen_no_count,
    tickets_sold,
    (SELECT count(*) FROM present WHERE tickets_sold = modes.tickets_sold) AS tickets_sold_count,
    ticket_price,
    (SELECT count(*) FROM present WHERE ticket_price = modes.ticket_price) AS ticket_price_count,
    occupancy,
    (SELECT count(*) FROM present WHERE occupancy = modes.occupancy) AS occupancy_count,
    projection,
    (SELECT count(*) FROM present WHERE projection = modes.projection) AS projection_count,
    subtitled,
    (SELECT count(*) FROM present WHERE subtitled = modes.subtitled) AS subtitled_count
FROM modes
