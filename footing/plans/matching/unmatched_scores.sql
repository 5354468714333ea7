WITH folded AS (
    SELECT email, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM (SELECT email FROM profile_saves UNION SELECT customer FROM score_events)
),
near AS (
    SELECT spelling, min(email) AS near_email
    FROM folded SEMI JOIN profile_saves USING (email)
    GROUP BY spelling
)
SELECT customer, count(*) AS scores, max(record_time) AS last_seen, near_email,
       CASE WHEN customer IN (SELECT email FROM snapshot_profiles) THEN 'in_snapshot'
            WHEN near_email IS NOT NULL THEN 'spelling'
            ELSE 'unknown' END AS cause
FROM score_events JOIN folded ON customer = email LEFT JOIN near USING (spelling)
WHERE customer NOT IN (SELECT email FROM profile_saves)
GROUP BY customer, near_email
