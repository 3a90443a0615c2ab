WITH numbers AS (
    SELECT
        starts_at::DATE AS show_date,
        tickets_sold,
        ticket_price,
        snack_revenue,
        occupancy
    FROM screenings
),
cells AS (
    FROM (SELECT show_date, COLUMNS(* EXCLUDE (show_date))::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (show_date))))
),
finite AS (
    SELECT *, if(isfinite(v), v, NULL) AS x FROM cells
)
SELECT
    show_date,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
    n_missing / n_rows AS missing_ratio,
    avg(x) AS mean,
    min(x) AS min,
    max(x) AS max,
    missing_ratio > 0.8 AS sparse
FROM finite
GROUP BY show_date, column_name
