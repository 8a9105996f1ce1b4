SELECT username, posts, positive, neutral, negative,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT username, count(*)::BIGINT AS posts,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
           sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS s,
           count(polarity)::HUGEINT AS n
    FROM stored_posts GROUP BY username
)
