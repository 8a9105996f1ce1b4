SELECT kpartition, outcome, count(*)::BIGINT AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY kpartition) AS share
FROM (
    SELECT DISTINCT ON (kpartition, koffset) kpartition, coalesce(reject_reason, 'accepted') AS outcome
    FROM checked_records
) GROUP BY kpartition, outcome
