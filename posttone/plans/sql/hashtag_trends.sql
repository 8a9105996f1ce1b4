-- Per UTC day and hashtag: posts, authors, tone, posts of the day before, and
-- whether an active rule has one of the hashtag's words.
SELECT day, hashtag, posts, authors,
       (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_polarity,
       coalesce((SELECT d.posts FROM daily d WHERE d.hashtag = daily.hashtag AND d.day = daily.day - 1), 0)::BIGINT AS previous_posts,
       hashtag IN (SELECT hashtag FROM tag_words JOIN rule_keywords ON keyword = word) AS tracked
FROM daily
