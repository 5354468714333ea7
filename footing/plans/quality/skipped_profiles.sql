WITH skipped AS (
    SELECT record_time,
           unnest(CASE WHEN len(entries) > 0 THEN entries[2:]
                       ELSE json_extract(doc, '$.zsetEntries[*]') END) AS entry
    FROM (SELECT DISTINCT ON (partition_no, record_offset) * FROM store_writes)
    WHERE set_name = 'Customer'
),
decoded AS (
    SELECT record_time,
           try(decode(from_base64(entry ->> 'element'))) AS member_text,
           CASE WHEN try(json_type(member_text)) = 'OBJECT' THEN member_text END AS profile,
           profile ->> 'email' AS email,
           profile ->> 'birthDay' AS birthDay
    FROM skipped
)
SELECT email, split_part(birthDay, '-', 1) AS birthYear, count(*) AS entries,
       min(record_time) AS first_seen, email NOT IN (SELECT email FROM profile_saves) AS lost
FROM decoded
WHERE email IS NOT NULL AND birthDay IS NOT NULL
GROUP BY email, birthYear
