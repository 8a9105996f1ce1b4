-- Negative posts of each rule in order of time; one more than an hour after the
-- one before it opens an incident.
SELECT rule_id, tag, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS posts,
       count(DISTINCT username) AS authors,
       (sign(sum(p)) * ((2 * abs(sum(p)) + count(*)) // (2 * count(*))) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY rule_id ORDER BY timestamp, id) AS number
    FROM (
        SELECT rule_id, tag, id, timestamp, username, CAST(round(polarity * 10000) AS HUGEINT) AS p,
               CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY rule_id ORDER BY timestamp, id)
                         <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
        FROM (SELECT DISTINCT id, rule_id, tag
              FROM (SELECT id, unnest(tokens) AS tok FROM stored_posts) t
              JOIN rule_keywords r ON r.keyword = t.tok)
        JOIN stored_posts USING (id)
        WHERE label = 'negative' AND timestamp IS NOT NULL
    )
)
GROUP BY rule_id, tag, number
