SELECT customer, score, email, birthYear FROM risk_pairs
