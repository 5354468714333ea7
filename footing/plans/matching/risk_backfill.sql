SELECT customer, score, email, birthYear, score_time::DATE AS score_day FROM risk_pairs
