SELECT
    run_id,
    start_date,
    end_date,
    paid_date,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date NOT LIKE '0000%'
        THEN try_cast(start_date AS DATE)
    END AS start_date_parsed,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date NOT LIKE '0000%'
        THEN try_cast(end_date AS DATE)
    END AS end_date_parsed,
    CASE WHEN regexp_full_match(paid_date, '\d{4}-\d\d-\d\d') AND paid_date NOT LIKE '0000%'
        THEN try_cast(paid_date AS DATE)
    END AS paid_date_parsed
FROM film_runs
