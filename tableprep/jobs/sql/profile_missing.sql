WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
),
gaps AS (
    SELECT column_name, n_rows, n_rows - n_present AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM present)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT
    *,
    ((n_missing::HUGEINT * 100000 // nullif(n_rows, 0) + 5) // 10) / 100 AS missing_pct
FROM gaps
