SELECT
    viewer_id,
    coalesce(age, min(age) OVER ()) AS age,
    coalesce(income, min(income) OVER ()) AS income,
    coalesce(
        if(isnan(spend), NULL, spend),
        min(if(isnan(spend), NULL, spend)) OVER (),
        spend
    ) AS spend,
    coalesce(
        if(isnan(loyalty), NULL, loyalty),
        min(if(isnan(loyalty), NULL, loyalty)) OVER (),
        loyalty
    ) AS loyalty,
    coalesce(
        if(isnan(card_fee), NULL, card_fee),
        min(if(isnan(card_fee), NULL, card_fee)) OVER (),
        card_fee
    ) AS card_fee,
    coalesce(referrals, min(referrals) OVER ()) AS referrals
FROM viewers
