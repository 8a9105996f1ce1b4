SELECT DISTINCT ON (kpartition, koffset) kpartition, koffset, broker_time, reject_reason,
       json_str AS raw_value
FROM checked_records WHERE reject_reason IS NOT NULL
