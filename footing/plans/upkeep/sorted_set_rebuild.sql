-- Replays each member's writes one by one, from an absent member on.
WITH writes AS (
    SELECT DISTINCT set_name, member, record_time, partition_no, record_offset, member_no,
                    existType, incr, member_score
    FROM written_members
    WHERE set_name IS NOT NULL AND member IS NOT NULL AND member_score IS NOT NULL
    UNION ALL BY NAME
    SELECT set_name, encode(member_text) AS member, false AS incr, member_score FROM set_snapshot
),
histories AS (
    SELECT set_name, member,
           list({'condition': existType, 'adds': incr, 'score': member_score}
                ORDER BY record_time NULLS FIRST, partition_no, record_offset, member_no) AS history
    FROM writes
    GROUP BY set_name, member
),
replayed AS (
    SELECT set_name, member,
           list_reduce(
               list_prepend(NULL, history),
               lambda held, next: CASE
                   WHEN next.condition = 'NX' AND held IS NOT NULL THEN held
                   WHEN next.condition = 'XX' AND held IS NULL THEN held
                   WHEN next.adds
                       THEN struct_update(next, score := coalesce(held.score, 0) + next.score)
                   ELSE next END) AS held
    FROM histories
)
SELECT set_name, to_base64(member) AS element, held.score AS member_score
FROM replayed
WHERE held IS NOT NULL
