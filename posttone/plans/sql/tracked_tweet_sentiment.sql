SELECT rule_id, tag, label, total,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT p.rule_id, p.tag, l.label, count(*)::BIGINT AS total,
           sum(CAST(round(l.polarity * 10000) AS BIGINT))::HUGEINT AS s,
           count(l.polarity)::HUGEINT AS n
    FROM tweet_pairs p JOIN labelled l ON l.k = p.id
    GROUP BY 1, 2, 3
)
