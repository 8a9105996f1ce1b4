SELECT accuracy, 0.70::DOUBLE AS target, accuracy >= 0.70 AS passed
FROM (
    SELECT coalesce(count(*) FILTER (WHERE expected_label = label) / nullif(count(*), 0), 0.0)::DOUBLE AS accuracy
    FROM predicted
)
