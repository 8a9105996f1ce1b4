SELECT id, received_at, text, "user", timestamp, like_count, retweet_count FROM wire_tweets
