WITH numbers AS (
    SELECT
        date_trunc('month', reported_at)::DATE AS month,
        tickets_sold,
        ticket_price,
        snack_revenue,
        occupancy,
        booking_fee
    FROM screenings
),
cells AS (
    FROM (SELECT month, COLUMNS(* EXCLUDE (month))::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (month))))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x FROM cells
)
SELECT
    batch_month,
    column_name,
    count(*) AS n_rows,
    count(x) AS n,
    avg(x) AS mean,
    if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS stddev,
    min(x) AS min,
    max(x) AS max
FROM (SELECT DISTINCT month AS batch_month FROM numbers)
JOIN finite ON month <= batch_month
GROUP BY batch_month, column_name
