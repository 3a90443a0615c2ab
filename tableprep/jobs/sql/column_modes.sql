WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
)
SELECT mode(COLUMNS(*) ORDER BY COLUMNS(*)) FROM present
