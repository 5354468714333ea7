SELECT customer, risk_time, score, score::DOUBLE - lag(score::DOUBLE) OVER own AS score_change,
       avg(score) OVER (own ROWS 3 PRECEDING) AS mean_last_4,
       count(*) OVER last_week AS scores_7d, avg(score) OVER last_week AS mean_7d
FROM settled_scores
WINDOW own AS (PARTITION BY customer ORDER BY risk_time),
       last_week AS (PARTITION BY customer ORDER BY epoch_us(risk_time)
                     RANGE 168 * 3600000000 - 1 PRECEDING)
