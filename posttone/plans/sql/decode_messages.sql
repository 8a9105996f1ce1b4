SELECT kpartition, koffset, broker_time, json_str FROM checked_records
