-- What each word adds to the mean polarity of a week and of the week before.
SELECT (w.week::DATE) AS week, t.word, coalesce(c.posts, 0)::BIGINT AS posts,
       coalesce(c.contribution, 0.0) AS contribution, coalesce(p.contribution, 0.0) AS previous,
       coalesce(c.contribution, 0.0) - coalesce(p.contribution, 0.0) AS change
FROM weeks w
JOIN weeks before ON before.week = w.week - INTERVAL 7 DAY
JOIN (SELECT week, word FROM week_words UNION SELECT week + INTERVAL 7 DAY, word FROM week_words) t ON t.week = w.week
LEFT JOIN week_words c ON c.week = w.week AND c.word = t.word
LEFT JOIN week_words p ON p.week = before.week AND p.word = t.word
