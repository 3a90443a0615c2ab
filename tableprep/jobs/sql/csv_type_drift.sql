WITH records AS (
    SELECT
        file_name,
        line_no,
        line_text,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
        ) AS f
    FROM film_csv_lines
),
data AS (
    SELECT * FROM records WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
fits AS (
    SELECT
        *,
        regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INT) IS NOT NULL AS is_int,
        regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') AS is_double,
        regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v NOT LIKE '0000%'
            AND try_cast(v AS DATE) IS NOT NULL AS is_date
    FROM (SELECT file_name, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS v FROM data)
    WHERE v IS NOT NULL
),
files AS (
    SELECT
        file_name,
        column_no,
        count(*) AS n_values,
        CASE WHEN bool_and(is_int) THEN 'int'
            WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_date) THEN 'date'
            ELSE 'string'
        END AS file_type
    FROM fits
    WHERE column_no <= 18
    GROUP BY file_name, column_no
),
folder AS (
    SELECT
        column_no,
        CASE WHEN bool_and(is_int) THEN 'int'
            WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_date) THEN 'date'
            ELSE 'string'
        END AS folder_type
    FROM fits
    GROUP BY column_no
)
SELECT *, file_type <> folder_type AS differs FROM files JOIN folder USING (column_no)
