-- Keywords of active tracking rules: each comma-separated piece cleaned and
-- tokenized like post text (DuckDB).
rule_keywords AS (
    SELECT DISTINCT rule_id, tag, keyword
    FROM (
        SELECT rule_id, tag, unnest(list_filter(string_split(lower(trim(regexp_replace(
                   regexp_replace(regexp_replace(piece,
                       'https?://[^\p{Z}\t-\r\x1c-\x1f\x85]+|www\.[^\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'),
                       '@[\p{L}\p{N}_]+', ' ', 'g'),
                   '[^a-zA-Z0-9'']+', ' ', 'g'))), ' '), lambda x: x <> '')) AS keyword
        FROM (
            SELECT rule_id, tag, unnest(string_split(rule_text, ',')) AS piece
            FROM track_rules WHERE is_active AND rule_text IS NOT NULL
        )
    )
)
