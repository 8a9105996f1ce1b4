-- Raw topic records parsed against the wire schema and checked against the
-- store constraints (DuckDB).  One row per record, identical copies included.
_decoded AS (
    SELECT kpartition, koffset, timezone('UTC', broker_time) AS broker_time, value,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS json_str,
           coalesce(octet_length(value) > 0, false) AS has_bytes
    FROM post_messages
),
_objects AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(json_str) THEN json_type(json_str) = 'OBJECT' END, false) AS is_object
    FROM _decoded
),
_fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_type(json_str, '$.id') END AS id_type,
           CASE WHEN is_object THEN json_type(json_str, '$.like_count') END AS like_type,
           CASE WHEN is_object THEN json_type(json_str, '$.retweet_count') END AS rt_type,
           CASE WHEN is_object THEN json_extract_string(json_str, '$.text') END AS text,
           CASE WHEN is_object THEN json_extract_string(json_str, '$.user') END AS username,
           CASE WHEN is_object THEN json_extract_string(json_str, '$.timestamp') END AS raw_timestamp
    FROM _objects
),
_typed AS (
    SELECT *,
           CASE WHEN id_type IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(json_str, '$.id') AS BIGINT) END AS id,
           CASE WHEN like_type IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(json_str, '$.like_count') AS BIGINT) END AS like_count,
           CASE WHEN rt_type IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(json_str, '$.retweet_count') AS BIGINT) END AS retweet_count
    FROM _fields
),
checked_records AS (
    SELECT kpartition, koffset, broker_time, value, json_str, has_bytes, is_object,
           id, text, username, raw_timestamp, like_count, retweet_count,
           has_bytes AND (NOT is_object
                          OR (coalesce(id_type, 'NULL') <> 'NULL' AND id IS NULL)
                          OR (coalesce(like_type, 'NULL') <> 'NULL' AND like_count IS NULL)
                          OR (coalesce(rt_type, 'NULL') <> 'NULL' AND retweet_count IS NULL)) AS malformed,
           CASE WHEN NOT has_bytes THEN 'empty'
                WHEN NOT is_object THEN 'malformed'
                WHEN id IS NULL THEN 'missing_id'
                WHEN text IS NULL THEN 'missing_text'
                WHEN length(username) > 64 THEN 'username_too_long'
           END AS reject_reason
    FROM _typed
),
accepted_records AS (
    SELECT DISTINCT ON (kpartition, koffset) *
    FROM checked_records
    WHERE reject_reason IS NULL
),
parsed_times AS (
    SELECT DISTINCT ON (kpartition, koffset) kpartition, koffset, raw_timestamp,
           CASE WHEN regexp_full_match(coalesce(raw_timestamp, ''),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?(Z|[+-][0-9]{2}:[0-9]{2}Z?)')
                THEN timezone('UTC', try_strptime(
                    regexp_replace(regexp_replace(raw_timestamp, '([+-][0-9]{2}:[0-9]{2})Z$', '\1'), 'Z$', '+00:00'),
                    ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))
           END AS ts
    FROM checked_records
)
