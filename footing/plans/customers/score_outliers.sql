WITH centred AS (
    SELECT customer, risk_time, score, median(score::DOUBLE) OVER own AS median_score
    FROM settled_scores
    WINDOW own AS (PARTITION BY customer)
    QUALIFY count(*) OVER own >= 10
)
SELECT *, median(abs(score - median_score)) OVER (PARTITION BY customer) AS spread
FROM centred
QUALIFY spread > 0 AND abs(score - median_score) > 5 * spread
