WITH aged AS (
    SELECT customer, score, strftime(risk_time, '%Y-%m') AS month_name,
           CASE WHEN regexp_full_match(birthYear, '\d{4}')
                THEN year(risk_time) - birthYear::INTEGER END AS age,
           CASE WHEN age BETWEEN 0 AND 119 THEN concat(age // 10 * 10, '-', age // 10 * 10 + 9)
                ELSE 'unknown' END AS band
    FROM settled_scores LEFT JOIN latest_profiles ON customer = email
)
SELECT coalesce(band, 'all') AS age_band, coalesce(month_name, 'all') AS risk_month,
       count(*) AS scores, count(DISTINCT customer) AS customers, avg(score) AS mean_score
FROM aged
GROUP BY CUBE (band, month_name)
HAVING count(*) > 0
