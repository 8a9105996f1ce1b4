-- Posts that each pair of polarity thresholds labels as the hand label says.
SELECT lower, upper, positive_correct, neutral_correct, negative_correct,
       coalesce(correct / nullif(total, 0), 0.0)::DOUBLE AS accuracy,
       row_number() OVER (ORDER BY correct DESC, abs(lower + 0.10) + abs(upper - 0.10), lower DESC, upper) = 1 AS best
FROM (
    SELECT *, positive_correct + neutral_correct + negative_correct AS correct
    FROM (
        SELECT lower, upper,
               coalesce(sum(n) FILTER (e = 'positive' AND p > upper), 0)::BIGINT AS positive_correct,
               coalesce(sum(n) FILTER (e = 'neutral' AND p BETWEEN lower AND upper), 0)::BIGINT AS neutral_correct,
               coalesce(sum(n) FILTER (e = 'negative' AND p < lower), 0)::BIGINT AS negative_correct,
               coalesce(sum(n), 0)::BIGINT AS total
        FROM (SELECT (-i / 100.0)::DECIMAL(3, 2) AS lower FROM range(101) r(i))
        CROSS JOIN (SELECT (i / 100.0)::DECIMAL(3, 2) AS upper FROM range(101) r(i))
        LEFT JOIN (
            SELECT lp.expected_label AS e, l.polarity::DECIMAL(6, 4) AS p, count(*) AS n
            FROM labelled_posts lp JOIN labelled l ON l.k = lp.post_id
            WHERE lp.expected_label IN ('positive', 'neutral', 'negative') GROUP BY ALL
        ) ON true
        GROUP BY lower, upper
    )
)
