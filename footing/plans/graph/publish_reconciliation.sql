SELECT customer, score, birthYear,
       count(*) FILTER (is_due) AS expected,
       count(*) FILTER (NOT is_due) AS published,
       CASE WHEN expected = 0 THEN 'unexpected'
            WHEN published < expected THEN 'lost' ELSE 'repeated' END AS status
FROM (
    SELECT customer, score, birthYear, true AS is_due FROM risk_pairs
    UNION ALL
    SELECT customer, score, birthYear, false FROM published_records WHERE readable
)
GROUP BY customer, score, birthYear
HAVING expected <> published
UNION ALL
SELECT NULL, NULL, NULL, 0, count(*), 'unreadable'
FROM published_records WHERE NOT readable HAVING count(*) > 0
