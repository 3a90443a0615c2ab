WITH usual AS (
    SELECT
        film_id,
        mode(tickets_sold ORDER BY tickets_sold) AS tickets_sold,
        mode(ticket_price ORDER BY ticket_price) AS ticket_price,
        mode(projection ORDER BY projection) AS projection
    FROM screenings
    GROUP BY film_id
),
overall AS (
    SELECT
        mode(tickets_sold ORDER BY tickets_sold) AS tickets_sold,
        mode(ticket_price ORDER BY ticket_price) AS ticket_price,
        mode(projection ORDER BY projection) AS projection
    FROM screenings
)
SELECT
    screening_id,
    film_id,
    coalesce(s.tickets_sold, usual.tickets_sold, (SELECT tickets_sold FROM overall))
        AS tickets_sold,
    coalesce(s.ticket_price, usual.ticket_price, (SELECT ticket_price FROM overall))
        AS ticket_price,
    coalesce(s.projection, usual.projection, (SELECT projection FROM overall))
        AS projection
FROM screenings AS s LEFT JOIN usual USING (film_id)
