SELECT feed, record_time::DATE AS record_day, sum(deliveries)::BIGINT AS rows_read,
       count(*) AS rows_kept,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS payload_bytes,
       min(record_time) AS first_time, max(record_time) AS last_time
FROM (
    SELECT feed, partition_no, record_offset, record_time, record_value, count(*) AS deliveries
    FROM all_records
    GROUP BY ALL
)
GROUP BY feed, record_day
