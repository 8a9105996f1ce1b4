SELECT o.hour, o.records, o.accepted, o.rejected, coalesce(p.stored_posts, 0)::BIGINT AS stored_posts
FROM (
    SELECT date_trunc('hour', broker_time) AS hour, count(*)::BIGINT AS records,
           count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
           count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected
    FROM (SELECT DISTINCT ON (kpartition, koffset) * FROM checked_records)
    GROUP BY 1
) o
LEFT JOIN (
    SELECT date_trunc('hour', broker_time) AS hour, count(*) AS stored_posts
    FROM first_accepted GROUP BY 1
) p USING (hour)
