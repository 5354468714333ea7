SELECT customer, record_time AS last_seen,
       lead(record_time) OVER (PARTITION BY customer ORDER BY record_time) AS resumed_at
FROM (SELECT DISTINCT customer, record_time FROM score_events WHERE customer IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(record_time) FROM score_records))
        > last_seen + INTERVAL 336 HOUR
