WITH numbers AS (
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
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x FROM cells
)
SELECT
    column_name,
    count(x) AS n,
    avg(x) AS mean,
    if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS stddev,
    min(x) AS min,
    max(x) AS max
FROM (DESCRIBE FROM numbers) LEFT JOIN finite USING (column_name)
GROUP BY column_name
