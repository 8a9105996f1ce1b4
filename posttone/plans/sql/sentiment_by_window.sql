-- Label summary per one-hour tumbling window aligned to the epoch.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, label, total,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity
FROM (
    SELECT date_trunc('hour', timestamp) AS window_start, label, count(*)::BIGINT AS total,
           sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS s,
           count(polarity)::HUGEINT AS n
    FROM stored_posts WHERE timestamp IS NOT NULL GROUP BY 1, 2
)
