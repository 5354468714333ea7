WITH s AS (
    SELECT customer, score, coalesce(min(epoch_us(arrived_at)), epoch_us(record_time)) AS arrival
    FROM score_events LEFT JOIN score_arrivals USING (partition_no, record_offset)
    GROUP BY partition_no, record_offset, record_time, customer, score
),
p AS (
    SELECT email, birthYear, coalesce(min(epoch_us(arrived_at)), epoch_us(record_time)) AS arrival
    FROM profile_saves LEFT JOIN change_arrivals USING (partition_no, record_offset)
    GROUP BY partition_no, record_offset, record_time, email, birthYear
),
due AS (
    SELECT customer, score, birthYear, min(greatest(s.arrival, p.arrival)) AS due_at
    FROM s JOIN p ON customer = email
    GROUP BY ALL
),
delays AS (
    SELECT make_timestamp(due_at)::DATE AS due_day, (min(epoch_us(sent_at)) - due_at) / 1e6 AS delay
    FROM due
    LEFT JOIN (FROM published_records WHERE readable) sent
        ON sent.customer = due.customer AND sent.birthYear = due.birthYear
        AND sent.score IS NOT DISTINCT FROM due.score
    GROUP BY due.customer, due.score, due.birthYear, due_at
)
SELECT due_day,
       count(*) AS points,
       count(*) - count(delay) AS unpublished,
       list_sort(list(delay))[(count(delay) + 1) // 2] AS p50_seconds,
       list_sort(list(delay))[(99 * count(delay) + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY due_day
