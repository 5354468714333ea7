SELECT test_id, customer, coalesce(len(step_ms), 0)::INTEGER AS steps,
       stopped_at IS NOT NULL AND steps >= 30 AS completed,
       (epoch_us(stopped_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       list_avg(step_ms) AS mean_step_ms, list_stddev_samp(step_ms) AS stddev_step_ms,
       list_max(step_ms) AS longest_step_ms
FROM distinct_tests
