SELECT rule_id, tag, label, total,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT r.rule_id, r.tag, sp.label, count(*)::BIGINT AS total,
           sum(CAST(round(sp.polarity * 10000) AS BIGINT))::HUGEINT AS s,
           count(sp.polarity)::HUGEINT AS n
    FROM (SELECT DISTINCT id, rule_id, tag
          FROM (SELECT id, unnest(tokens) AS tok FROM stored_posts) t
          JOIN rule_keywords r ON r.keyword = t.tok) r
    JOIN stored_posts sp USING (id)
    GROUP BY 1, 2, 3
)
