SELECT tweet_id AS id, timezone('UTC', received_at) AS received_at, text
FROM first_deliveries ORDER BY received_at, tweet_id LIMIT 1000
