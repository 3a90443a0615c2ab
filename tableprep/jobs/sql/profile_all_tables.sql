WITH declared AS (
    SELECT 'films' AS table_name, * FROM (DESCRIBE films)
    UNION ALL SELECT 'film_updates' AS table_name, * FROM (DESCRIBE film_updates)
    UNION ALL SELECT 'screenings' AS table_name, * FROM (DESCRIBE screenings)
    UNION ALL SELECT 'film_runs' AS table_name, * FROM (DESCRIBE film_runs)
    UNION ALL SELECT 'venues' AS table_name, * FROM (DESCRIBE venues)
    UNION ALL SELECT 'viewers' AS table_name, * FROM (DESCRIBE viewers)
    UNION ALL SELECT 'reviews' AS table_name, * FROM (DESCRIBE reviews)
    UNION ALL SELECT 'viewer_surveys' AS table_name, * FROM (DESCRIBE viewer_surveys)
),
kinds AS (
    SELECT
        table_name,
        column_name,
        column_type,
        CASE WHEN column_type LIKE '%[]' OR column_type LIKE 'STRUCT%' THEN 'nested'
            WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type = 'BOOLEAN' THEN 'boolean'
            WHEN column_type IN ('DATE', 'TIMESTAMP') THEN 'date'
            ELSE 'numeric'
        END AS kind
    FROM declared
),
cells AS (
    SELECT 'films' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM films)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film_updates' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM film_updates)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'screenings' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM screenings)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film_runs' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM film_runs)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'venues' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM venues)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'viewers' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM viewers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'viewer_surveys' AS table_name, true AS in_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM viewer_surveys)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
numbers AS (
    SELECT
        *,
        CASE WHEN column_type = 'FLOAT' THEN try_cast(v AS FLOAT)::DOUBLE
            WHEN kind = 'numeric' THEN try_cast(v AS DOUBLE)
        END AS number,
        if(isfinite(number), number, NULL) AS x
    FROM kinds LEFT JOIN cells USING (table_name, column_name)
)
SELECT
    table_name,
    column_name,
    kind,
    count(in_table) AS n_rows,
    count(in_table) FILTER (v IS NULL OR isnan(number)) AS n_missing,
    avg(x) AS mean,
    if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS stddev,
    min(x) AS min,
    max(x) AS max,
    if(kind = 'text', count(*) FILTER (regexp_matches(v, '[^a-zA-Z ]')), NULL) AS n_non_alpha
FROM numbers
GROUP BY table_name, column_name, kind
