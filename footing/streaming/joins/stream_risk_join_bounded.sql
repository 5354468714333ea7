SELECT customer, score, email, birthYear, score_time, profile_time
FROM risk_pairs
WHERE profile_time BETWEEN score_time - INTERVAL 720 HOUR AND score_time + INTERVAL 720 HOUR
