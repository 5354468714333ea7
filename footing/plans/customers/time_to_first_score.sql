SELECT email, first_saved, first_scored,
       (epoch_us(first_scored) - epoch_us(first_saved)) / 1e6 AS wait_seconds
FROM (SELECT email, min(record_time) AS first_saved FROM profile_saves GROUP BY email)
LEFT JOIN (
    SELECT customer, min(record_time) AS first_scored
    FROM score_events
    WHERE score IS NOT NULL
    GROUP BY customer
) ON customer = email
