SELECT
    film_id,
    coalesce(num_critic_for_reviews,
        mode(num_critic_for_reviews ORDER BY num_critic_for_reviews) OVER ())
        AS num_critic_for_reviews,
    coalesce(duration, mode(duration ORDER BY duration) OVER ()) AS duration,
    coalesce(actor_3_likes, mode(actor_3_likes ORDER BY actor_3_likes) OVER ())
        AS actor_3_likes,
    coalesce(actor_1_likes, mode(actor_1_likes ORDER BY actor_1_likes) OVER ())
        AS actor_1_likes,
    coalesce(gross, mode(gross ORDER BY gross) OVER ()) AS gross,
    coalesce(num_voted_users, mode(num_voted_users ORDER BY num_voted_users) OVER ())
        AS num_voted_users,
    coalesce(cast_total_likes, mode(cast_total_likes ORDER BY cast_total_likes) OVER ())
        AS cast_total_likes,
    coalesce(facenumber_in_poster, mode(facenumber_in_poster ORDER BY facenumber_in_poster) OVER ())
        AS facenumber_in_poster,
    coalesce(num_user_for_reviews, mode(num_user_for_reviews ORDER BY num_user_for_reviews) OVER ())
        AS num_user_for_reviews,
    coalesce(budget, mode(budget ORDER BY budget) OVER ()) AS budget,
    coalesce(actor_2_likes, mode(actor_2_likes ORDER BY actor_2_likes) OVER ())
        AS actor_2_likes,
    coalesce(
        if(isnan(score), NULL, score),
        mode(if(isnan(score), NULL, score) ORDER BY if(isnan(score), NULL, score)) OVER (),
        score
    ) AS score,
    coalesce(title_year, mode(title_year ORDER BY title_year) OVER ()) AS title_year
FROM films
