SELECT customer, risk_time, score, record_time FROM settled_scores
