-- Per UTC day and label: posts, share of the day, exact mean polarity.
SELECT day, label, total, total / sum(total) OVER (PARTITION BY day) AS share,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT CAST(timestamp AS DATE) AS day, label, count(*)::BIGINT AS total,
           sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS s,
           count(polarity)::HUGEINT AS n
    FROM stored_posts WHERE timestamp IS NOT NULL GROUP BY 1, 2
)
