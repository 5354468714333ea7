WITH customers AS (
    SELECT customer, try_cast(birthYear AS INTEGER) AS birth_year, avg(score) AS mean_score
    FROM settled_scores JOIN latest_profiles ON customer = email
    WHERE regexp_full_match(birthYear, '\d{4}') AND birth_year BETWEEN 1900 AND 2024
    GROUP BY customer, birth_year
),
fitted AS (
    SELECT *, avg(birth_year) OVER () AS usual_year, avg(mean_score) OVER () AS usual_score,
           CASE WHEN min(birth_year) OVER () < max(birth_year) OVER ()
                THEN regr_slope(mean_score, birth_year) OVER () ELSE 0 END AS slope
    FROM customers
)
SELECT customer, birth_year, mean_score,
       usual_score + slope * (birth_year - usual_year) AS expected_score, slope
FROM fitted
