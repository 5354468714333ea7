SELECT customer, risk_time, score, lag(risk_time) OVER own AS previous_time,
       lag(score) OVER own AS previous_score
FROM settled_scores
WINDOW own AS (PARTITION BY customer ORDER BY risk_time)
QUALIFY score::DOUBLE - previous_score::DOUBLE >= 10
