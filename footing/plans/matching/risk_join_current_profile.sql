SELECT partition_no, record_offset, customer, score, birthYear,
       CASE WHEN email IS NULL THEN 'none'
            WHEN saved_at IS NULL THEN 'snapshot'
            ELSE 'feed' END AS profile_source
FROM score_events LEFT JOIN current_profiles ON customer = email
WHERE customer IS NOT NULL
