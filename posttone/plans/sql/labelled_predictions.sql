-- Labelled posts with the pipeline's label; needs score_text.
predicted AS (
    SELECT lp.post_id, lp.text, lp.expected_label, l.label
    FROM labelled_posts lp JOIN labelled l ON l.k = lp.post_id
)
