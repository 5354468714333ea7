SELECT customer, score, email, birthYear
FROM score_events JOIN (SELECT DISTINCT email, birthYear FROM profile_saves) ON customer = email
