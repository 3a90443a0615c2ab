SELECT
    screening_id,
    year(booked_on)::INT AS booked_on_year_extracted,
    month(booked_on)::INT AS booked_on_month_extracted,
    day(booked_on)::INT AS booked_on_day_extracted,
    year(starts_at)::INT AS starts_at_year_extracted,
    month(starts_at)::INT AS starts_at_month_extracted,
    day(starts_at)::INT AS starts_at_day_extracted
FROM screenings
