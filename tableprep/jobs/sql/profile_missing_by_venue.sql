WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
),
cells AS (
    FROM (SELECT venue_id, COLUMNS(* EXCLUDE (venue_id))::VARCHAR FROM present)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (venue_id))))
)
SELECT
    venue_id,
    column_name,
    count(*) AS n_rows,
    n_rows - count(v) AS n_missing,
    n_missing / n_rows AS missing_ratio,
    missing_ratio > 0.8 AS sparse
FROM cells
GROUP BY venue_id, column_name
