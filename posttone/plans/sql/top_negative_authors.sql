SELECT CAST(row_number() OVER (ORDER BY negative DESC, username) AS INTEGER) AS rank,
       username, negative, posts
FROM (
    SELECT username, count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
           count(*)::BIGINT AS posts
    FROM stored_posts WHERE username IS NOT NULL GROUP BY username
)
WHERE negative > 0
ORDER BY negative DESC, username
LIMIT 10
