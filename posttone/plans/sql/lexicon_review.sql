-- Each word's use in hand-labelled posts against its lexicon entry.
SELECT word, positive, neutral, negative, tone, polarity,
       CASE WHEN entry IS NULL THEN 'missing' WHEN tone * polarity < 0 THEN 'opposed' END AS finding
FROM (
    SELECT w.word, positive, neutral, negative, e.word AS entry, e.polarity,
           CASE WHEN positive + negative > 0 THEN (positive / ps - negative / ns) / (positive / ps + negative / ns) END AS tone
    FROM (
        SELECT word, count(*) FILTER (expected_label = 'positive')::BIGINT AS positive,
               count(*) FILTER (expected_label = 'neutral')::BIGINT AS neutral,
               count(*) FILTER (expected_label = 'negative')::BIGINT AS negative
        FROM (
            SELECT lp.expected_label, unnest(list_distinct(l.tokens)) AS word
            FROM labelled_posts lp JOIN labelled l ON l.k = lp.post_id
        )
        WHERE expected_label IN ('positive', 'neutral', 'negative')
        GROUP BY word
    ) w
    CROSS JOIN (
        SELECT greatest(count(*) FILTER (expected_label = 'positive'), 1)::DOUBLE AS ps,
               greatest(count(*) FILTER (expected_label = 'negative'), 1)::DOUBLE AS ns
        FROM labelled_posts
    )
    LEFT JOIN lexicon_entries e ON e.word = w.word
)
