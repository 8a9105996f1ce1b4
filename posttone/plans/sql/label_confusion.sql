SELECT expected_label, label, count(*)::BIGINT AS posts FROM predicted GROUP BY 1, 2
