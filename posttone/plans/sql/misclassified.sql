SELECT post_id, text, expected_label, label FROM predicted
WHERE expected_label IS DISTINCT FROM label
