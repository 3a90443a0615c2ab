WITH finite AS (
    SELECT
        film_id,
        num_critic_for_reviews::DOUBLE AS z_num_critic_for_reviews,
        duration::DOUBLE AS m_duration,
        actor_3_likes::DOUBLE AS z_actor_3_likes,
        actor_1_likes::DOUBLE AS z_actor_1_likes,
        gross::DOUBLE AS z_gross,
        num_voted_users::DOUBLE AS z_num_voted_users,
        cast_total_likes::DOUBLE AS z_cast_total_likes,
        facenumber_in_poster::DOUBLE AS m_facenumber_in_poster,
        num_user_for_reviews::DOUBLE AS z_num_user_for_reviews,
        budget::DOUBLE AS z_budget,
        actor_2_likes::DOUBLE AS z_actor_2_likes,
        if(isfinite(score::DOUBLE), score::DOUBLE, NULL) AS m_score,
        title_year::DOUBLE AS m_title_year
    FROM films
),
scaled AS (
    SELECT
        film_id,
        CASE WHEN COLUMNS('^m_(.*)') IS NULL THEN NULL
            WHEN min(COLUMNS('^m_(.*)')) OVER () = max(COLUMNS('^m_(.*)')) OVER () THEN 0.5
            ELSE (COLUMNS('^m_(.*)') - min(COLUMNS('^m_(.*)')) OVER ())
                / (max(COLUMNS('^m_(.*)')) OVER () - min(COLUMNS('^m_(.*)')) OVER ())
        END AS "normalized_\1",
        CASE WHEN COLUMNS('^z_(.*)') IS NULL THEN NULL
            WHEN min(COLUMNS('^z_(.*)')) OVER () = max(COLUMNS('^z_(.*)')) OVER () THEN 0
            ELSE (COLUMNS('^z_(.*)') - avg(COLUMNS('^z_(.*)')) OVER ())
                / stddev_samp(COLUMNS('^z_(.*)')) OVER ()
        END AS "normalized_\1"
    FROM finite
)
SELECT
    film_id,
    normalized_num_critic_for_reviews,
    normalized_duration,
    normalized_actor_3_likes,
    normalized_actor_1_likes,
    normalized_gross,
    normalized_num_voted_users,
    normalized_cast_total_likes,
    normalized_facenumber_in_poster,
    normalized_num_user_for_reviews,
    normalized_budget,
    normalized_actor_2_likes,
    normalized_score,
    normalized_title_year
FROM scaled
