-- Each topic position once, if its value is a JSON object.
objects AS (
    SELECT DISTINCT ON (kpartition, koffset) broker_time, json_str
    FROM checked_records
    WHERE is_object
)
