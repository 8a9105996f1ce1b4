SELECT kpartition, koffset, id, reject_reason FROM checked_records
