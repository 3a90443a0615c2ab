SELECT
    update_id,
    changed_at,
    second(changed_at)::INT AS changed_at_second_extracted
FROM film_updates
