-- The stored posts table: the earliest-arriving accepted record per id,
-- enriched (DuckDB).  Needs checked_records, parsed_times, lexicon_entries
-- and score_text.
first_accepted AS (
    SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY id ORDER BY broker_time, kpartition, koffset) AS rn
        FROM accepted_records a
    ) WHERE rn = 1
),
to_score AS (
    SELECT id AS k, text FROM first_accepted
)
