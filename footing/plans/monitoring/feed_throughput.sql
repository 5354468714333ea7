WITH partitions AS (
    SELECT feed, date_trunc('hour', record_time) AS hour_start, count(*) AS delivered,
           count(DISTINCT record_offset) AS offsets, sum(octet_length(record_value)) AS bytes
    FROM all_records
    GROUP BY feed, hour_start, partition_no
),
hours AS (
    SELECT feed,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM partitions
    GROUP BY feed
)
SELECT feed, hour_start, coalesce(sum(delivered), 0)::BIGINT AS records,
       coalesce(sum(delivered - offsets), 0)::BIGINT AS redelivered,
       coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
       max(delivered) / sum(delivered) AS busiest_share
FROM hours LEFT JOIN partitions USING (feed, hour_start)
GROUP BY feed, hour_start
