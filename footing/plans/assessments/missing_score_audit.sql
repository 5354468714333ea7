SELECT test_id, t.customer, stopped_at, test_no
FROM completed_tests t
ANTI JOIN complete_scores s
    ON s.customer = t.customer AND risk_time BETWEEN stopped_at AND stopped_at + INTERVAL 60 SECOND
WHERE test_no >= 4
