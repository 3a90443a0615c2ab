WITH declared AS (
    SELECT 'film_runs' AS table_name, * FROM (DESCRIBE film_runs)
    UNION ALL SELECT 'reviews', * FROM (DESCRIBE reviews)
),
cells AS (
    SELECT 'film_runs' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM film_runs)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(v, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(v, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(v, ' ') AS TIMESTAMP)
        END AS moment
    FROM cells
),
profile AS (
    SELECT
        table_name,
        column_name,
        column_type,
        column_type IN ('DATE', 'TIMESTAMP') AS is_date,
        if(column_type = 'VARCHAR', count(moment) / nullif(count(v), 0), NULL) AS parse_ratio
    FROM declared LEFT JOIN parsed USING (table_name, column_name)
    GROUP BY table_name, column_name, column_type
)
SELECT
    table_name,
    column_name,
    regexp_matches(lower(column_name), 'date|time|year') AS name_hint,
    parse_ratio,
    if(is_date OR parse_ratio >= 0.9, 'extract', 'none') AS action,
    count(*) FILTER (is_date OR parse_ratio >= 0.9) OVER (PARTITION BY table_name) >= 2
        AS duration_available,
    CASE WHEN is_date THEN 'it has a date or timestamp type'
        WHEN parse_ratio >= 0.9 THEN 'at least 90% of its values are dates'
        WHEN parse_ratio < 0.9 THEN 'under 90% of its values are dates'
        WHEN column_type = 'VARCHAR' THEN 'it has no values'
        ELSE 'its type cannot hold dates'
    END AS reason
FROM profile
