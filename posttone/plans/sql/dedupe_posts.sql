SELECT f.id, f.kpartition, f.koffset, f.broker_time, f.text, f.username, c.copies
FROM first_accepted f
JOIN (SELECT id, count(*)::BIGINT AS copies FROM accepted_records GROUP BY id) c USING (id)
