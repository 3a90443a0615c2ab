SELECT review_id, headline FROM reviews WHERE regexp_matches(headline, '[^a-zA-Z ]')
