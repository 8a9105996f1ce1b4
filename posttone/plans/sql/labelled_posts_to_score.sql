-- Hand-labelled posts, to be scored by their post id.
to_score AS (
    SELECT post_id AS k, text FROM labelled_posts
)
