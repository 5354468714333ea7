WITH known AS (
    SELECT DISTINCT ON (email, record_time) email, record_time AS profile_time, birthYear
    FROM profile_saves
    ORDER BY partition_no DESC, record_offset DESC
)
SELECT partition_no, record_offset, customer, score, known.birthYear, profile_time,
       coalesce(known.birthYear <> latest.birthYear, false) AS stale
FROM score_events
ASOF LEFT JOIN known ON customer = known.email AND record_time >= profile_time
LEFT JOIN latest_profiles latest ON customer = latest.email
WHERE customer IS NOT NULL
