SELECT feed, partition_no, lag(record_offset) OVER by_offset + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing,
       lag(record_time) OVER by_offset AS time_before, record_time AS time_after
FROM all_records
WINDOW by_offset AS (PARTITION BY feed, partition_no ORDER BY record_offset)
QUALIFY missing > 0
