WITH finite AS (
    SELECT
        *,
        if(isfinite(age::DOUBLE), age::DOUBLE, NULL) AS x_age,
        if(isfinite(income::DOUBLE), income::DOUBLE, NULL) AS x_income,
        if(isfinite(spend::DOUBLE), spend::DOUBLE, NULL) AS x_spend,
        if(isfinite(loyalty::DOUBLE), loyalty::DOUBLE, NULL) AS x_loyalty,
        if(isfinite(card_fee::DOUBLE), card_fee::DOUBLE, NULL) AS x_card_fee,
        if(isfinite(referrals::DOUBLE), referrals::DOUBLE, NULL) AS x_referrals
    FROM viewers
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
