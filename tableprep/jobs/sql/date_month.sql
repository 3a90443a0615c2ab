WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(joined_on, ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(joined_on, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(joined_on, ' ') AS TIMESTAMP)
        END AS moment
    FROM viewers
)
SELECT viewer_id, joined_on, month(moment)::INT AS joined_on_month_extracted FROM parsed
