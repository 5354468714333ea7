SELECT customer, score, email, birthYear,
       CASE WHEN greatest(score_time, profile_time) < TIMESTAMP '2024-04-01' THEN 1
            ELSE 2 END AS run_no
FROM risk_pairs
