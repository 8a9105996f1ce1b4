-- Posts of each hashtag and day, and the words of each hashtag.
tagged AS (
    SELECT id, timestamp::DATE AS day, username, polarity,
           unnest(list_distinct(list_transform(regexp_extract_all(
               regexp_replace(text, 'https?://[^\p{Z}\t-\r\x1c-\x1f\x85]+|www\.[^\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'),
               '#([\p{L}\p{N}_]+)', 1), lambda x: lower(x)))) AS hashtag
    FROM stored_posts WHERE timestamp IS NOT NULL
),
daily AS (
    SELECT day, hashtag, count(*)::BIGINT AS posts, count(DISTINCT username)::BIGINT AS authors,
           sum(CAST(round(polarity * 10000) AS BIGINT))::HUGEINT AS s, count(polarity)::HUGEINT AS n
    FROM tagged GROUP BY day, hashtag
),
tag_words AS (
    SELECT hashtag, unnest(string_split(trim(regexp_replace(hashtag, '[^a-zA-Z0-9'']+', ' ', 'g')), ' ')) AS word
    FROM (SELECT DISTINCT hashtag FROM tagged)
)
