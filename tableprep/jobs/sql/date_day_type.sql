SELECT
    screening_id,
    starts_at,
    CASE isodow(starts_at) IN (6, 7) WHEN true THEN 'weekend' WHEN false THEN 'weekday'
    END AS starts_at_weekday_extracted,
    CASE isodow(starts_at) IN (5, 6) WHEN true THEN 'weekend' WHEN false THEN 'weekday'
    END AS starts_at_weekday_fri_sat
FROM screenings
