WITH compared AS (
    SELECT *, score <= lag(score) OVER (PARTITION BY customer ORDER BY risk_time) AS breaks
    FROM settled_scores
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY customer ORDER BY risk_time) AS run_no
    FROM compared
)
SELECT customer, min(risk_time) AS start_time, max(risk_time) AS end_time, count(*) AS scores,
       arg_min(score, risk_time) AS start_score, arg_max(score, risk_time) AS end_score
FROM numbered
GROUP BY customer, run_no
HAVING count(*) >= 4
