SELECT id, timestamp, label, polarity FROM stored_posts
WHERE timestamp >= TIMESTAMP '2025-04-01 00:00:00' AND timestamp < TIMESTAMP '2025-04-08 00:00:00'
