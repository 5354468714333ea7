SELECT birthYear, floor(score)::BIGINT AS score_bin, count(*) AS points,
       count(DISTINCT customer) AS customers
FROM risk_pairs
WHERE score IS NOT NULL
GROUP BY birthYear, score_bin
