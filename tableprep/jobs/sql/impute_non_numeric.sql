SELECT
    review_id,
    coalesce(posted_at, mode(posted_at ORDER BY posted_at) OVER ()) AS posted_at,
    coalesce(author, mode(author ORDER BY author) OVER ()) AS author,
    coalesce(headline, mode(headline ORDER BY headline) OVER ()) AS headline,
    coalesce(body, mode(body ORDER BY body) OVER ()) AS body,
    coalesce(lang, mode(lang ORDER BY lang) OVER ()) AS lang,
    coalesce(verdict, mode(verdict ORDER BY verdict) OVER ()) AS verdict,
    stars,
    coalesce(verified, mode(verified ORDER BY verified) OVER ()) AS verified,
    coalesce(seen_on, mode(seen_on ORDER BY seen_on) OVER ()) AS seen_on,
    tags,
    coalesce(page_url, mode(page_url ORDER BY page_url) OVER ()) AS page_url
FROM reviews
