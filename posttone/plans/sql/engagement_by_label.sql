SELECT label, count(*)::BIGINT AS posts, count(like_count)::BIGINT AS counted,
       avg(like_count)::DOUBLE AS avg_like_count, avg(retweet_count)::DOUBLE AS avg_retweet_count
FROM stored_posts GROUP BY label
