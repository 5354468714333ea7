WITH cohorts AS (
    SELECT email, date_trunc('week', min(record_time))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM profile_saves
    GROUP BY email
)
SELECT cohort_week, ((record_time::DATE - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT email) AS active, cohort_size, active / cohort_size AS share
FROM cohorts JOIN score_events ON customer = email
WHERE score IS NOT NULL AND record_time >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
