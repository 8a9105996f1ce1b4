SELECT c.kpartition, c.koffset, c.raw_timestamp AS raw, p.ts
FROM checked_records c JOIN parsed_times p USING (kpartition, koffset)
