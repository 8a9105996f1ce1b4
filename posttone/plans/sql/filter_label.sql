SELECT id, label, polarity, timestamp FROM stored_posts WHERE label IN ('negative')
