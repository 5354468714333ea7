WITH fields AS (
    SELECT feed, record_time, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM all_records, json_each(doc) AS field
)
SELECT feed, field_name, json_type, count(*) AS records,
       min(record_time) AS first_seen, max(record_time) AS last_seen,
       (feed, field_name, json_type) IN (
           ('change_feed', 'key', 'string'), ('change_feed', 'zSetEntries', 'array'),
           ('score_feed', 'customer', 'string'), ('score_feed', 'score', 'number'),
           ('score_feed', 'riskDate', 'string')) AS declared
FROM fields
GROUP BY feed, field_name, json_type
