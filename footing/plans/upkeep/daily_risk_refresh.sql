SELECT risk_time::DATE AS risk_day, count(*) AS scores, count(DISTINCT customer) AS customers,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM settled_scores
GROUP BY risk_day
