SELECT
    screening_id,
    booked_on,
    starts_at,
    reported_at,
    hour(booked_on)::INT AS booked_on_hour_extracted,
    hour(starts_at)::INT AS starts_at_hour_extracted,
    hour(reported_at)::INT AS reported_at_hour_extracted
FROM screenings
