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
    column_name,
    (row_number() OVER (ORDER BY column_name NOT LIKE '%_id', column_name))::INT AS column_no,
    n_rows,
    n_rows - n_missing AS n_present
FROM gaps
WHERE 5 * n_missing <= 4 * n_rows
