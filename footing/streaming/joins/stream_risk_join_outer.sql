SELECT customer, score, s.record_time AS score_time, birthYear, p.record_time AS profile_time
FROM score_events s
LEFT JOIN profile_saves p
    ON customer = email
    AND p.record_time BETWEEN s.record_time - INTERVAL 720 HOUR AND s.record_time + INTERVAL 1 HOUR
WHERE customer IS NOT NULL
