SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE expected_label = label)::BIGINT AS correct,
       coalesce(count(*) FILTER (WHERE expected_label = label) / nullif(count(*), 0), 0.0)::DOUBLE AS accuracy
FROM predicted
