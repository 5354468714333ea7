SELECT birthYear, count(DISTINCT customer) AS customers, count(*) AS scores,
       avg(score) AS mean_score, stddev_samp(score) AS stddev_score, min(score) AS min_score,
       median(score::DOUBLE) AS median_score, max(score) AS max_score
FROM settled_scores JOIN latest_profiles ON customer = email
GROUP BY birthYear
