SELECT customer, count(*) AS scores, min(risk_time) AS first_time, max(risk_time) AS last_time,
       arg_max(score, risk_time) AS last_score, avg(score) AS mean_score, max(score) AS max_score,
       CASE WHEN count(*) > 1 THEN regr_slope(score, elapsed / 86400e6) END AS slope_per_day
FROM (
    SELECT *, epoch_us(risk_time) - min(epoch_us(risk_time)) OVER (PARTITION BY customer) AS elapsed
    FROM settled_scores
)
GROUP BY customer
