SELECT id, clean_text, tokens, label FROM stored_posts ORDER BY id LIMIT 10
