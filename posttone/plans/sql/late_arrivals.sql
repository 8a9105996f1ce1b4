SELECT a.kpartition, a.koffset, a.id, p.ts AS timestamp, a.broker_time,
       (epoch_us(a.broker_time) - epoch_us(p.ts)) / 1000000.0 AS lateness_seconds
FROM accepted_records a JOIN parsed_times p USING (kpartition, koffset)
WHERE p.ts IS NOT NULL AND (epoch_us(a.broker_time) - epoch_us(p.ts)) > 3600000000
