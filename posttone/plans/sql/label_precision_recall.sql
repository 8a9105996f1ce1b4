SELECT label, predicted, actual, hits, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM (
    SELECT name AS label,
           count(*) FILTER (WHERE p.label = name)::BIGINT AS predicted,
           count(*) FILTER (WHERE p.expected_label = name)::BIGINT AS actual,
           count(*) FILTER (WHERE p.label = name AND p.expected_label = name)::BIGINT AS hits,
           (count(*) FILTER (WHERE p.label = name AND p.expected_label = name)
             / nullif(count(*) FILTER (WHERE p.label = name), 0))::DOUBLE AS precision,
           (count(*) FILTER (WHERE p.label = name AND p.expected_label = name)
             / nullif(count(*) FILTER (WHERE p.expected_label = name), 0))::DOUBLE AS recall
    FROM (VALUES ('positive'), ('neutral'), ('negative')) AS names(name)
    CROSS JOIN predicted p
    GROUP BY name
)
