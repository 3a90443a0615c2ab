WITH RECURSIVE present AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM films
),
gaps AS (
    SELECT column_name, n_rows, n_rows - n_present AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM present)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
),
named AS (
    SELECT if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) FROM present
),
patterns AS (
    SELECT list_filter(names, lambda c: c IS NOT NULL) AS missing
    FROM (SELECT [*COLUMNS(*)] AS names FROM named)
),
steps AS (
    SELECT []::VARCHAR[] AS dropped, count(*) AS n_complete FROM patterns WHERE missing = []
    UNION ALL (
        SELECT
            list_append(dropped, column_name),
            (
                SELECT count(*) FROM patterns
                WHERE list_has_all(list_append(dropped, column_name), missing)
            ) AS completed
        FROM steps JOIN gaps ON NOT list_contains(dropped, column_name)
        WHERE 5 * n_complete < 4 * n_rows
        ORDER BY completed DESC, n_missing DESC, column_name
        LIMIT 1
    )
)
SELECT
    len(dropped)::INT AS round_no,
    dropped[-1] AS dropped_column,
    n_complete,
    (SELECT count(*) FROM films) AS n_rows
FROM steps
