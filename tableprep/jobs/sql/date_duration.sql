SELECT
    screening_id,
    (settled_on - booked_on)::INT AS booked_on_settled_on_duration,
    (reported_at::DATE - starts_at::DATE)::INT AS starts_at_reported_at_duration
FROM screenings
