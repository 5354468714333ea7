WITH bounds AS (SELECT unnest([1, 24, 168, 720, 2160]) AS bound_hours),
distances AS (
    SELECT score_id, abs(epoch_us(s.record_time) - epoch_us(p.record_time)) AS distance,
           unnest([1, 24, 168, 720, 2160]) AS bound_hours
    FROM (SELECT customer, record_time, row_number() OVER () AS score_id FROM score_events) s
    JOIN profile_saves p ON customer = email
),
partners AS (
    SELECT bound_hours, score_id, count(*) FILTER (distance <= bound_hours * 3600000000) AS kept
    FROM distances
    GROUP BY bound_hours, score_id
)
SELECT bound_hours, coalesce(sum(kept), 0)::BIGINT AS pairs_kept,
       count(*) FILTER (kept > 0) AS scores_kept, count(*) FILTER (kept = 0) AS scores_lost
FROM bounds LEFT JOIN partners USING (bound_hours)
GROUP BY bound_hours
