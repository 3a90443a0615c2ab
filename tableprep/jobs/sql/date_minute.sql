SELECT
    screening_id,
    starts_at,
    minute(starts_at)::INT AS starts_at_minute_extracted
FROM screenings
