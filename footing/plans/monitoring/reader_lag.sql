WITH positions AS (
    SELECT job_name, topic, partition_no, make_timestamp(epoch_us(saved_at)) AS saved_at,
           min(next_offset) AS next_offset
    FROM reader_offsets
    GROUP BY ALL
),
lags AS (
    SELECT job_name, p.topic, saved_at,
           greatest(coalesce(max(record_offset) + 1 - next_offset, 0), 0) AS behind
    FROM positions p
    LEFT JOIN all_records r
        ON p.topic = r.topic AND p.partition_no = r.partition_no AND record_time <= saved_at
    GROUP BY job_name, p.topic, p.partition_no, saved_at, next_offset
)
SELECT job_name, topic, saved_at, count(*) AS partitions, sum(behind)::BIGINT AS total_lag,
       max(behind) AS max_lag
FROM lags
GROUP BY job_name, topic, saved_at
