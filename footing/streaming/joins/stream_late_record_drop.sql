WITH stamps AS (
    SELECT *, lag(stamp) OVER (PARTITION BY feed, partition_no ORDER BY record_offset) AS previous
    FROM (SELECT DISTINCT feed, partition_no, record_offset, epoch_us(record_time) AS stamp
          FROM all_records)
),
judged AS (
    SELECT feed, partition_no, record_offset, record_time::DATE AS record_day,
           (max(least(stamp, previous)) FILTER (previous IS NOT NULL) OVER arrived - stamp) / 1e6
               AS late_seconds,
           late_seconds > 3600 AS dropped
    FROM all_records JOIN stamps USING (feed, partition_no, record_offset)
    WINDOW arrived AS (PARTITION BY feed, partition_no ORDER BY record_offset)
),
counts AS (
    SELECT record_day,
           count(*) FILTER (feed = 'score_feed') AS score_records,
           count(*) FILTER (feed = 'score_feed' AND dropped) AS scores_dropped,
           count(*) FILTER (feed = 'change_feed') AS change_records,
           count(*) FILTER (feed = 'change_feed' AND dropped) AS changes_dropped,
           max(late_seconds) FILTER (dropped) AS max_late_seconds
    FROM judged
    GROUP BY record_day
),
s AS (
    SELECT * FROM score_events
    ANTI JOIN (FROM judged WHERE dropped AND feed = 'score_feed')
        USING (partition_no, record_offset)
),
p AS (
    SELECT * FROM profile_saves
    ANTI JOIN (FROM judged WHERE dropped AND feed = 'change_feed')
        USING (partition_no, record_offset)
),
matched AS (
    SELECT s.record_time::DATE AS record_day, count(*) AS matches
    FROM s JOIN p ON customer = email
    WHERE abs(epoch_us(s.record_time) - epoch_us(p.record_time)) <= 720 * 3600000000
    GROUP BY record_day
)
SELECT counts.*, coalesce(matches, 0) AS matches FROM counts LEFT JOIN matched USING (record_day)
