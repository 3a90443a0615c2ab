WITH present AS (
    SELECT * REPLACE (
        if(isnan(snack_revenue), NULL, snack_revenue) AS snack_revenue,
        if(isnan(occupancy), NULL, occupancy) AS occupancy,
        if(isnan(booking_fee), NULL, booking_fee) AS booking_fee
    )
    FROM screenings
),
history AS (
    FROM present WHERE reported_at < '2024-01-01'
),
modes AS (
    SELECT mode(COLUMNS(*) ORDER BY COLUMNS(*)) FROM history
),
fitted AS (
    SELECT min(tickets_sold)::DOUBLE AS low, max(tickets_sold)::DOUBLE AS high FROM history
),
filled AS (
    SELECT
        screening_id,
        film_id,
        coalesce(starts_at, (SELECT m.starts_at FROM modes AS m)) AS starts_at,
        coalesce(tickets_sold, (SELECT m.tickets_sold FROM modes AS m)) AS tickets_sold,
        coalesce(snack_revenue, (SELECT m.snack_revenue FROM modes AS m)) AS snack_revenue,
        coalesce(projection, (SELECT m.projection FROM modes AS m)) AS projection
    FROM (SELECT DISTINCT * FROM present)
)
SELECT
    * REPLACE (regexp_replace(projection, '[^a-zA-Z ]', '', 'g') AS projection),
    hour(starts_at)::INT AS starts_at_hour_extracted,
    (SELECT CASE WHEN tickets_sold IS NULL THEN NULL WHEN low = high THEN 0.5
        ELSE (tickets_sold - low) / (high - low) END FROM fitted) AS normalized_tickets_sold
FROM filled
