SELECT a.kpartition, a.koffset, p.ts, strftime(p.ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS formatted
FROM accepted_records a JOIN parsed_times p USING (kpartition, koffset)
WHERE p.ts IS NOT NULL
