SELECT id, rule_id, tag FROM tweet_pairs
