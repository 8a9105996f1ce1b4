-- Clean, tokenize, score and label the rows of to_score(k, text), where k
-- is unique; needs lexicon_entries (DuckDB).
_cleaned AS (
    SELECT k, text,
           lower(trim(regexp_replace(
               regexp_replace(
                   regexp_replace(coalesce(text, ''),
                       'https?://[^\p{Z}\t-\r\x1c-\x1f\x85]+|www\.[^\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'),
                   '@[\p{L}\p{N}_]+', ' ', 'g'),
               '[^a-zA-Z0-9'']+', ' ', 'g'))) AS clean_text
    FROM to_score
),
_tokens AS (
    SELECT k, text, clean_text, list_filter(string_split(clean_text, ' '), lambda x: x <> '') AS tokens
    FROM _cleaned
),
_token_rows AS (
    SELECT k, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos
    FROM _tokens
),
_token_lex AS (
    SELECT t.k, t.pos, t.tok, l.polarity, l.subjectivity, l.is_modifier,
           lag(t.tok, 1) OVER w AS p1,
           lag(t.tok, 2) OVER w AS p2,
           lag(t.tok, 3) OVER w AS p3,
           lag(l.is_modifier) OVER w AS p1_mod,
           lag(l.intensity) OVER w AS p1_intensity,
           lead(l.word IS NOT NULL) OVER w AS n1_lex
    FROM _token_rows t LEFT JOIN lexicon_entries l ON l.word = t.tok
    WINDOW w AS (PARTITION BY t.k ORDER BY t.pos)
),
_term_flags AS (
    SELECT *,
           coalesce(p1_mod, false) AS modified
    FROM _token_lex
    WHERE polarity IS NOT NULL AND NOT (is_modifier AND coalesce(n1_lex, false))
),
_term_lead AS (
    SELECT *,
           CASE WHEN modified THEN p2 ELSE p1 END AS lead1,
           CASE WHEN modified THEN p3 ELSE p2 END AS lead2
    FROM _term_flags
),
_term_neg AS (
    SELECT *,
           coalesce(lead1 IN ('no', 'not', 'never') OR lead1 LIKE '%n''t', false)
           OR coalesce(length(lead1) = 1 AND (lead2 IN ('no', 'not', 'never') OR lead2 LIKE '%n''t'), false)
           AS negated
    FROM _term_lead
),
_term_values AS (
    SELECT k, tok, negated,
           CASE WHEN NOT modified THEN 1.0 WHEN negated THEN 1.0 / p1_intensity ELSE p1_intensity END AS kk,
           polarity, subjectivity
    FROM _term_neg
),
_term_scaled AS (
    SELECT k, tok AS word,
           CAST(round(round(least(greatest(polarity * kk, -1.0), 1.0)
                            * CASE WHEN negated THEN -0.5 ELSE 1.0 END, 6) * 1000000) AS BIGINT) AS pol6,
           CAST(round(round(least(subjectivity * kk, 1.0), 6) * 1000000) AS BIGINT) AS sub6
    FROM _term_values
),
_term_sums AS (
    SELECT k, sum(pol6)::HUGEINT AS ps, sum(sub6)::HUGEINT AS ss, count(*)::HUGEINT AS n
    FROM _term_scaled
    GROUP BY k
),
scored AS (
    SELECT t.k, t.text, t.clean_text, t.tokens,
           coalesce(sign(s.ps) * ((2 * abs(s.ps) + 100 * s.n) // (200 * s.n)) / 10000.0, 0.0)::DOUBLE AS polarity,
           coalesce(((2 * s.ss + 100 * s.n) // (200 * s.n)) / 10000.0, 0.0)::DOUBLE AS subjectivity
    FROM _tokens t LEFT JOIN _term_sums s ON s.k = t.k
),
labelled AS (
    SELECT *,
           CASE WHEN polarity > 0.1 THEN 'positive' WHEN polarity < -0.1 THEN 'negative' ELSE 'neutral' END AS label
    FROM scored
)
