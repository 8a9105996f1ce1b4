-- Per label: posts and mean polarity to 4 decimals, halves away from zero,
-- from an exact integer sum of 1e-4 units.
SELECT label, total,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT label, count(*)::BIGINT AS total,
           sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS s,
           count(polarity)::HUGEINT AS n
    FROM stored_posts GROUP BY label
)
