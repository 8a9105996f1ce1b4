SELECT post_id, text, expected_label FROM labelled_posts ORDER BY post_id LIMIT 5000
