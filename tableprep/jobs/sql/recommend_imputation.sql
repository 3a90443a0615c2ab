WITH present AS (
    SELECT
        response_id,
        viewer_id,
        COLUMNS('^q0([0-6].|70)$'),
        if(isnan(COLUMNS('^q0(7[1-9]|8[0-5])$')), NULL, COLUMNS('^q0(7[1-9]|8[0-5])$')),
        COLUMNS('^q(08[6-9]|09.|100)$')
    FROM viewer_surveys
),
gaps AS (
    SELECT column_name, n_rows, n_rows - n_present AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM present)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT
    *,
    CASE WHEN missing_ratio > 0.8 THEN 'drop' WHEN n_missing > 0 THEN 'impute' ELSE 'none'
    END AS action,
    if(n_missing = 0, 'no value is missing', printf(
        '%d of %d values are missing, %s the threshold of 0.8',
        n_missing, n_rows, if(action = 'drop', 'above', 'within')
    )) AS reason
FROM gaps
