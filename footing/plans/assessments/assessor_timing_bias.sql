WITH RECURSIVE used AS MATERIALIZED (
    SELECT customer, assessor_id, seconds FROM completed_tests WHERE assessor_id IS NOT NULL
),
effects AS (
    SELECT DISTINCT 0 AS pass, assessor_id, 0::DOUBLE AS effect FROM used
    UNION ALL
    SELECT pass + 1, assessor_id, avg(seconds - level)
    FROM (
        SELECT *, avg(seconds - effect) OVER (PARTITION BY customer) AS level
        FROM used JOIN effects USING (assessor_id)
        WHERE pass < 10
    )
    GROUP BY pass, assessor_id
)
SELECT assessor_id, count(*) AS tests, avg(seconds) AS mean_seconds,
       (SELECT avg(seconds) FROM used) + effect AS adjusted_seconds
FROM used JOIN effects USING (assessor_id)
WHERE pass = 10
GROUP BY assessor_id, effect
