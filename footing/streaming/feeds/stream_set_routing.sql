SELECT CASE WHEN set_name IS NULL THEN 'unreadable'
            WHEN entries IS NULL THEN 'other'
            ELSE 'set:' || set_name END AS route,
       count(*) AS records, coalesce(sum(len(entries)), 0)::BIGINT AS members,
       max(record_time) AS last_time
FROM store_writes
GROUP BY route
