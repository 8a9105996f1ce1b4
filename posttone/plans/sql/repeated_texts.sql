-- Texts that two or more posts share but for their numbers, with their authors
-- and the difference that they make to the mean polarity of all posts.
SELECT pattern, posts, authors, top_author, first_time, last_time,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity,
       (all_s::DOUBLE / all_n - (all_s - s)::DOUBLE / nullif(all_n - n, 0)) / 10000 AS shift
FROM (
    SELECT pattern, count(*)::BIGINT AS posts, count(DISTINCT username)::BIGINT AS authors,
           min("timestamp") AS first_time, max("timestamp") AS last_time,
           sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS s, count(polarity)::HUGEINT AS n
    FROM (SELECT *, regexp_replace(clean_text, '[0-9]+', '0', 'g') AS pattern FROM stored_posts)
    WHERE pattern <> '' GROUP BY pattern HAVING count(*) > 1
)
LEFT JOIN (
    SELECT regexp_replace(clean_text, '[0-9]+', '0', 'g') AS p, username AS top_author
    FROM stored_posts WHERE username IS NOT NULL GROUP BY p, username
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY count(*) DESC, username) = 1
) ON p = pattern
CROSS JOIN (
    SELECT sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS all_s, count(polarity)::HUGEINT AS all_n
    FROM stored_posts
)
