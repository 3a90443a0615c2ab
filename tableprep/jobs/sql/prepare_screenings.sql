WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
),
filled AS (
    SELECT
        screening_id,
        film_id,
        venue_id,
        CASE WHEN avg((COLUMNS('_(on|at)$') IS NULL)::DOUBLE) OVER () <= 0.5
            THEN coalesce(
                COLUMNS('_(on|at)$'),
                mode(COLUMNS('_(on|at)$') ORDER BY COLUMNS('_(on|at)$')) OVER ()
            )
        END,
        CASE WHEN avg((COLUMNS('_no|ticket|snack|occupancy|fee|refunds') IS NULL)::DOUBLE)
                OVER () <= 0.5
            THEN coalesce(
                COLUMNS('_no|ticket|snack|occupancy|fee|refunds'),
                min(COLUMNS('_no|ticket|snack|occupancy|fee|refunds')) OVER ()
            )
        END,
        CASE WHEN avg((COLUMNS('^pro|subtitled') IS NULL)::DOUBLE) OVER () <= 0.5
            THEN coalesce(
                COLUMNS('^pro|subtitled'),
                mode(COLUMNS('^pro|subtitled') ORDER BY COLUMNS('^pro|subtitled')) OVER ()
            )
        END
    FROM present
),
finite AS (
    SELECT
        *,
        tickets_sold::DOUBLE AS tickets,
        if(isfinite(snack_revenue::DOUBLE), snack_revenue::DOUBLE, NULL) AS snacks
    FROM filled
)
SELECT
    * EXCLUDE (tickets, snacks)
        REPLACE (regexp_replace(projection, '[^a-zA-Z ]', '', 'g') AS projection),
    CASE isodow(starts_at) IN (6, 7) WHEN true THEN 'weekend' WHEN false THEN 'weekday'
    END AS starts_at_weekday_extracted,
    CASE WHEN tickets IS NULL THEN NULL
        WHEN min(tickets) OVER () = max(tickets) OVER () THEN 0
        ELSE (tickets - avg(tickets) OVER ()) / stddev_samp(tickets) OVER ()
    END AS normalized_tickets_sold,
    CASE WHEN snacks IS NULL THEN NULL
        WHEN min(snacks) OVER () = max(snacks) OVER () THEN 0
        ELSE (snacks - avg(snacks) OVER ()) / stddev_samp(snacks) OVER ()
    END AS normalized_snack_revenue
FROM finite
