SELECT birthYear,
       (row_number() OVER (PARTITION BY birthYear ORDER BY score DESC, customer))::INTEGER AS place,
       customer, score, risk_time, count(*) OVER (PARTITION BY birthYear) AS peers
FROM (SELECT DISTINCT ON (customer) * FROM settled_scores ORDER BY risk_time DESC)
JOIN latest_profiles ON customer = email
QUALIFY place <= 10
