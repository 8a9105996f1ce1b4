SELECT post_id, text, expected_label, label
FROM (SELECT * FROM predicted ORDER BY post_id LIMIT 5000)
WHERE expected_label IS DISTINCT FROM label
ORDER BY post_id LIMIT 10
