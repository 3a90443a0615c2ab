SELECT review_id, posted_at, hour(posted_at)::INT AS posted_at_hour_extracted FROM reviews
