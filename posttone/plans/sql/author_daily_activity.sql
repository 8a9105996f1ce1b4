SELECT a.username, a.day, a.posts, a.positive, a.neutral, a.negative, a.posts / d.day_posts AS share_of_day
FROM (
    SELECT username, CAST(timestamp AS DATE) AS day, count(*)::BIGINT AS posts,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative
    FROM stored_posts WHERE timestamp IS NOT NULL GROUP BY 1, 2
) a
JOIN (SELECT CAST(timestamp AS DATE) AS day, count(*) AS day_posts
      FROM stored_posts WHERE timestamp IS NOT NULL GROUP BY 1) d USING (day)
