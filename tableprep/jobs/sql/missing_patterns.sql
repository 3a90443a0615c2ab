WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
),
named AS (
    SELECT if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) FROM present
),
patterns AS (
    SELECT list_filter(names, lambda c: c IS NOT NULL) AS missing
    FROM (SELECT [*COLUMNS(*)] AS names FROM named)
)
SELECT
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing)::INT AS n_columns,
    count(*) AS n_rows,
    n_rows / (SELECT count(*) FROM screenings) AS row_share
FROM patterns
GROUP BY missing
