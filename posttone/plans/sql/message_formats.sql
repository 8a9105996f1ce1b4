-- Fields and types of the topic's JSON objects, and wire fields they lack.
SELECT field, type, count(*)::BIGINT AS records, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       (field IN ('id', 'like_count', 'retweet_count') AND type IN ('integer', 'null'))
       OR (field IN ('text', 'user', 'timestamp') AND type IN ('string', 'null')) AS expected
FROM (
    SELECT broker_time, e.key AS field,
           CASE WHEN e.type IN ('VARCHAR', 'BOOLEAN', 'NULL', 'OBJECT', 'ARRAY')
                THEN replace(lower(e.type), 'varchar', 'string')
                WHEN regexp_full_match(e.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE 'number' END AS type
    FROM objects, json_each(objects.json_str) e
    UNION ALL
    SELECT broker_time, wire, 'missing'
    FROM objects, unnest(['id', 'text', 'user', 'timestamp', 'like_count', 'retweet_count']) w(wire)
    WHERE NOT list_contains(json_keys(json_str), wire)
)
GROUP BY field, type
