SELECT customer, arg_max(score, risk_time) AS score, max(risk_time) AS risk_time, birthYear
FROM settled_scores JOIN latest_profiles ON customer = email
GROUP BY customer, birthYear
