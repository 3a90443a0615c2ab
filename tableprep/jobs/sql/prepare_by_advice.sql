WITH present AS (
    SELECT * REPLACE (
        if(isnan(spend), NULL, spend) AS spend,
        if(isnan(loyalty), NULL, loyalty) AS loyalty,
        if(isnan(card_fee), NULL, card_fee) AS card_fee
    )
    FROM viewers
),
filled AS (
    SELECT
        CASE WHEN avg((COLUMNS(*) IS NULL)::DOUBLE) OVER () <= 0.8
            THEN coalesce(COLUMNS(*), mode(COLUMNS(*) ORDER BY COLUMNS(*)) OVER ())
        END
    FROM present
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trim(COLUMNS('city|state_code|joined_on'), ' '),
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
        ) AND trim(COLUMNS('city|state_code|joined_on'), ' ') NOT LIKE '0000%'
            THEN try_cast(trim(COLUMNS('city|state_code|joined_on'), ' ') AS TIMESTAMP)
        END AS "\0_moment"
    FROM filled
),
advised AS (
    SELECT
        *,
        avg((COLUMNS('(.*)_moment') IS NOT NULL)::DOUBLE) OVER () >= 0.9 AS "\1_is_date"
    FROM parsed
),
cleaned AS (
    SELECT
        viewer_id,
        age,
        income,
        if(city_is_date, city, regexp_replace(city, '[^a-zA-Z ]', '', 'g'))
            AS city,
        if(state_code_is_date, state_code, regexp_replace(state_code, '[^a-zA-Z ]', '', 'g'))
            AS state_code,
        if(joined_on_is_date, joined_on, regexp_replace(joined_on, '[^a-zA-Z ]', '', 'g'))
            AS joined_on,
        spend,
        loyalty,
        card_fee,
        referrals,
        if(joined_on_is_date, year(joined_on_moment)::INT, NULL) AS joined_on_year_extracted
    FROM advised
),
finite AS (
    SELECT
        *,
        if(isfinite(age::DOUBLE), age::DOUBLE, NULL) AS x_age,
        if(isfinite(income::DOUBLE), income::DOUBLE, NULL) AS x_income,
        if(isfinite(spend::DOUBLE), spend::DOUBLE, NULL) AS x_spend,
        if(isfinite(loyalty::DOUBLE), loyalty::DOUBLE, NULL) AS x_loyalty,
        if(isfinite(card_fee::DOUBLE), card_fee::DOUBLE, NULL) AS x_card_fee,
        if(isfinite(referrals::DOUBLE), referrals::DOUBLE, NULL) AS x_referrals,
        joined_on_year_extracted::DOUBLE AS x_joined_on_year_extracted
    FROM cleaned
)
SELECT
    COLUMNS(lambda c: NOT starts_with(c, 'x_')),
    CASE WHEN min(COLUMNS('^x_(.*)')) OVER () = max(COLUMNS('^x_(.*)')) OVER () THEN NULL
        WHEN bool_and(COLUMNS('^x_(.*)') BETWEEN 0 AND 1) OVER () THEN NULL
        WHEN greatest(
            max(COLUMNS('^x_(.*)')) OVER () - avg(COLUMNS('^x_(.*)')) OVER (),
            avg(COLUMNS('^x_(.*)')) OVER () - min(COLUMNS('^x_(.*)')) OVER ()
        ) > 3 * stddev_samp(COLUMNS('^x_(.*)')) OVER ()
        THEN (COLUMNS('^x_(.*)') - avg(COLUMNS('^x_(.*)')) OVER ())
            / stddev_samp(COLUMNS('^x_(.*)')) OVER ()
        ELSE (COLUMNS('^x_(.*)') - min(COLUMNS('^x_(.*)')) OVER ())
            / (max(COLUMNS('^x_(.*)')) OVER () - min(COLUMNS('^x_(.*)')) OVER ())
    END AS "normalized_\1"
FROM finite
