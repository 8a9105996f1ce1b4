-- Posts of each week, and each word's part in the week's mean polarity.
weeks AS (
    SELECT date_trunc('week', timestamp)::TIMESTAMP AS week, count(*) AS size
    FROM stored_posts WHERE timestamp IS NOT NULL GROUP BY 1
),
week_words AS (
    SELECT w.week, s.word, count(DISTINCT s.k) AS posts,
           sum(s.pol6::DOUBLE / n.n) / 1000000.0 / any_value(w.size) AS contribution
    FROM _term_scaled s
    JOIN _term_sums n ON n.k = s.k
    JOIN stored_posts p ON p.id = s.k
    JOIN weeks w ON w.week = date_trunc('week', p.timestamp)::TIMESTAMP
    GROUP BY 1, 2
)
