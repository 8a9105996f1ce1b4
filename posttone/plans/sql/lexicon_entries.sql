-- The scoring lexicon, one entry per trimmed, lower-cased word; the entry
-- already in normal form wins, else the least stored word (DuckDB).
_lexicon_ranked AS (
    SELECT lower(regexp_replace(word, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS norm,
           word, polarity, subjectivity, intensity, is_modifier
    FROM lexicon
    WHERE word IS NOT NULL
),
lexicon_entries AS (
    SELECT norm AS word, polarity, subjectivity, intensity, is_modifier
    FROM (
        SELECT *, row_number() OVER (PARTITION BY norm ORDER BY (word <> norm), word) AS rn
        FROM _lexicon_ranked
    )
    WHERE rn = 1
)
