-- Delivered tweets (first delivery per id) as wire posts, and the keywords
-- of active tracking rules, cleaned like post text (DuckDB).
first_deliveries AS (
    SELECT DISTINCT ON (tweet_id) *
    FROM tweets ORDER BY tweet_id, received_at, text
),
wire_tweets AS (
    SELECT tweet_id AS id, timezone('UTC', received_at) AS received_at, text,
           coalesce(CAST(author_id AS VARCHAR), 'unknown') AS "user",
           strftime(timezone('UTC', coalesce(created_at, received_at)), '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp,
           NULL::BIGINT AS like_count, NULL::BIGINT AS retweet_count
    FROM tweets
),
to_score AS (
    SELECT tweet_id AS k, text FROM first_deliveries
)
