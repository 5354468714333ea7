WITH compared AS (
    SELECT *, lag(details) OVER feed_order IS DISTINCT FROM details AS differs
    FROM (
        SELECT DISTINCT email, [customerName, phone, birthDay] AS details,
                        record_time, partition_no, record_offset
        FROM profile_saves
    )
    WINDOW feed_order AS (PARTITION BY email ORDER BY record_time, partition_no, record_offset)
),
numbered AS (
    SELECT *, (sum(differs::INTEGER) OVER feed_order)::INTEGER AS version
    FROM compared
    WINDOW feed_order AS (PARTITION BY email ORDER BY record_time, partition_no, record_offset)
)
SELECT email, version, details[1] AS customerName, details[2] AS phone, details[3] AS birthDay,
       count(*) AS saves, min(record_time) AS valid_from,
       lead(min(record_time)) OVER (PARTITION BY email ORDER BY version) AS valid_to
FROM numbered
GROUP BY email, version, details
