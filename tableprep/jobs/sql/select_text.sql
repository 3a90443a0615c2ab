SELECT author, headline, body, lang, verdict, page_url FROM reviews
