SELECT count(*)::BIGINT AS posts FROM stored_posts
