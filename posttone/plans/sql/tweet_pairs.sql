tweet_pairs AS (
    SELECT DISTINCT t.k AS id, r.rule_id, r.tag
    FROM (SELECT k, unnest(tokens) AS tok FROM labelled) t
    JOIN rule_keywords r ON r.keyword = t.tok
)
