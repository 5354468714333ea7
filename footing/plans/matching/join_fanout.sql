SELECT email, count(*) - count(birthYear) AS scores, count(birthYear) AS profiles,
       count(DISTINCT birthYear) AS birth_years, scores * profiles AS pairs,
       CASE WHEN profiles > 0 THEN pairs - scores ELSE 0 END AS surplus
FROM (
    SELECT email, birthYear FROM profile_saves
    UNION ALL
    SELECT customer, NULL FROM score_events WHERE customer IS NOT NULL
)
GROUP BY email
