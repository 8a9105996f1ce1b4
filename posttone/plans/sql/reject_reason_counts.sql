SELECT outcome, count(*)::BIGINT AS records, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT DISTINCT ON (kpartition, koffset) coalesce(reject_reason, 'accepted') AS outcome
    FROM checked_records
) GROUP BY outcome
