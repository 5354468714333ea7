WITH positions AS (
    SELECT DISTINCT ON (topic, partition_no) topic, partition_no, next_offset
    FROM reader_offsets
    WHERE job_name = 'risk_job'
    ORDER BY saved_at DESC, next_offset
),
s AS (
    SELECT customer, score, next_offset IS NULL OR record_offset >= next_offset AS unread
    FROM score_events LEFT JOIN positions USING (topic, partition_no)
),
p AS (
    SELECT email, birthYear, next_offset IS NULL OR record_offset >= next_offset AS unread
    FROM profile_saves LEFT JOIN positions USING (topic, partition_no)
)
SELECT customer, score, email, birthYear,
       CASE WHEN s.unread AND p.unread THEN 'both'
            WHEN s.unread THEN 'score'
            ELSE 'profile' END AS unread_side
FROM s JOIN p ON customer = email
WHERE s.unread OR p.unread
