SELECT DISTINCT customer, risk_time, score FROM complete_scores
