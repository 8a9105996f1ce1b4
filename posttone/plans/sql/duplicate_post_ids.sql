SELECT id, count(*)::BIGINT AS copies, count(DISTINCT value)::BIGINT AS distinct_values,
       count(DISTINCT (coalesce(text, chr(1)) || chr(0) || coalesce(username, chr(1)))
             ) > 1 AS conflicting,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
FROM accepted_records GROUP BY id HAVING count(*) >= 2
