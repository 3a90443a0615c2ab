WITH RECURSIVE numbers AS (
    SELECT tickets_sold, ticket_price, snack_revenue, occupancy FROM screenings
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
passes AS (
    SELECT column_name, 0 AS pass, coalesce(list(v) FILTER (isfinite(v)), []) AS kept
    FROM (DESCRIBE FROM numbers) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT column_name, pass + 1, list_filter(kept, lambda x: abs(x - mean) <= 3 * sd) AS near
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sd FROM passes)
    WHERE pass < 20 AND list_unique(kept) > 1 AND len(near) < len(kept)
)
SELECT
    column_name,
    max(len(kept)) AS n,
    max(pass)::INT AS rounds,
    min(len(kept)) AS n_kept,
    list_avg(arg_max(kept, pass)) AS mean,
    if(n_kept > 1 AND list_unique(arg_max(kept, pass)) = 1,
        0, list_stddev_samp(arg_max(kept, pass))) AS stddev
FROM passes
GROUP BY column_name
