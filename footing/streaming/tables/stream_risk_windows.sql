SELECT window_start, birthYear, count(*) AS scores, avg(score) AS mean_score,
       max(score) AS max_score
FROM (
    SELECT birthYear, score,
           time_bucket(INTERVAL 6 HOUR, risk_time)
               - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM complete_scores JOIN latest_profiles ON customer = email
)
GROUP BY window_start, birthYear
