WITH finite AS (
    SELECT
        *,
        if(isfinite(age::DOUBLE), age::DOUBLE, NULL) AS x_age,
        if(isfinite(income::DOUBLE), income::DOUBLE, NULL) AS x_income,
        if(isfinite(spend::DOUBLE), spend::DOUBLE, NULL) AS x_spend,
        if(isfinite(card_fee::DOUBLE), card_fee::DOUBLE, NULL) AS x_card_fee
    FROM viewers
)
SELECT
    viewer_id,
    age,
    income,
    spend,
    card_fee,
    CASE WHEN COLUMNS('^x_(.*)') IS NULL THEN NULL
        WHEN min(COLUMNS('^x_(.*)')) OVER () = max(COLUMNS('^x_(.*)')) OVER () THEN 0
        ELSE (COLUMNS('^x_(.*)') - avg(COLUMNS('^x_(.*)')) OVER ())
            / stddev_samp(COLUMNS('^x_(.*)')) OVER ()
    END AS "normalized_\1"
FROM finite
