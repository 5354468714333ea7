SELECT record_day, count(*) AS scores, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay > 60) AS over_minute, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM (
    SELECT record_time::DATE AS record_day,
           (epoch_us(record_time) - epoch_us(risk_time)) / 1e6 AS delay
    FROM score_events
    WHERE risk_time IS NOT NULL
)
GROUP BY record_day
