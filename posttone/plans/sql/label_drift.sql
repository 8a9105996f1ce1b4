-- Daily label shares (0 when a label has no posts that day) against the
-- mean share of the previous seven days with posts.
SELECT day, label, share, trailing_share, share - trailing_share AS drift
FROM (
    SELECT d.day, l.label, coalesce(s.share, 0.0) AS share,
           avg(coalesce(s.share, 0.0)) OVER (PARTITION BY l.label ORDER BY d.day
                                             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_share
    FROM (SELECT DISTINCT CAST(timestamp AS DATE) AS day FROM stored_posts WHERE timestamp IS NOT NULL) d
    CROSS JOIN (VALUES ('positive'), ('neutral'), ('negative')) AS l(label)
    LEFT JOIN (
        SELECT day, label, total / sum(total) OVER (PARTITION BY day) AS share
        FROM (SELECT CAST(timestamp AS DATE) AS day, label, count(*) AS total
              FROM stored_posts WHERE timestamp IS NOT NULL GROUP BY 1, 2)
    ) s ON s.day = d.day AND s.label = l.label
)
