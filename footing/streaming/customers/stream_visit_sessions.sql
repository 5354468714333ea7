WITH compared AS (
    SELECT customer, risk_time, score,
           risk_time > lag(risk_time) OVER own + INTERVAL 30 MINUTE AS breaks
    FROM complete_scores
    WINDOW own AS (PARTITION BY customer ORDER BY risk_time)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY customer ORDER BY risk_time) AS visit_no
    FROM compared
)
SELECT customer, min(risk_time) AS visit_start, max(risk_time) AS visit_end, count(*) AS scores,
       avg(score) AS mean_score, max(score) AS max_score
FROM numbered
GROUP BY customer, visit_no
