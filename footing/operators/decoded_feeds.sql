-- The decoded feeds in DuckDB's SQL, shared by the statements that lie beside the queries.
-- All times are UTC without a zone.
WITH score_records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(record_time)) AS record_time),
           try(decode(record_value)) AS payload,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
    FROM score_feed
),
change_records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(record_time)) AS record_time),
           try(decode(record_value)) AS payload,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
    FROM change_feed
),
all_records AS (
    SELECT 'score_feed' AS feed, * FROM score_records
    UNION ALL
    SELECT 'change_feed', * FROM change_records
),
score_events AS (
    SELECT *,
           doc ->> 'customer' AS customer,
           CASE WHEN json_type(doc -> 'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'score')::FLOAT END AS score,
           doc ->> 'riskDate' AS riskDate,
           CASE WHEN regexp_full_match(riskDate,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast(riskDate AS TIMESTAMPTZ))) END AS risk_time
    FROM score_records
),
complete_scores AS (
    SELECT * FROM score_events
    WHERE customer IS NOT NULL AND score IS NOT NULL AND risk_time IS NOT NULL
),
settled_scores AS (
    SELECT customer, risk_time, score, record_time
    FROM complete_scores
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer, risk_time
        ORDER BY record_time DESC, partition_no DESC, record_offset DESC)
),
store_writes AS (
    SELECT *,
           try(decode(from_base64(doc ->> 'key'))) AS set_name,
           CASE WHEN json_type(doc -> 'zSetEntries') = 'ARRAY'
                THEN json_extract(doc, '$.zSetEntries[*]') END AS entries,
           entries[1] ->> 'element' AS first_element,
           try(decode(from_base64(first_element))) AS first_text
    FROM change_records
),
written_members AS (
    SELECT *,
           try(from_base64(entry ->> 'element')) AS member,
           CASE WHEN json_type(entry -> 'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (entry ->> 'score')::DOUBLE END AS member_score
    FROM (
        SELECT * EXCLUDE (entries, payload, record_value, doc),
               doc ->> 'existType' AS existType,
               coalesce((doc -> 'incr')::VARCHAR = 'true', false) AS incr,
               unnest(entries) AS entry,
               generate_subscripts(entries, 1) - 1 AS member_no
        FROM store_writes
    )
),
parsed_writes AS (
    SELECT *,
           CASE WHEN try(json_type(first_text)) = 'OBJECT' THEN first_text END AS profile,
           profile ->> 'customerName' AS customerName,
           profile ->> 'email' AS email,
           profile ->> 'phone' AS phone,
           profile ->> 'birthDay' AS birthDay
    FROM store_writes
),
profile_saves AS (
    SELECT *, split_part(birthDay, '-', 1) AS birthYear
    FROM parsed_writes
    WHERE set_name = 'Customer' AND email IS NOT NULL AND birthDay IS NOT NULL
),
latest_profiles AS (
    SELECT email, customerName, phone, birthDay, birthYear, record_time AS saved_at
    FROM profile_saves
    QUALIFY 1 = row_number() OVER (
        PARTITION BY email ORDER BY record_time DESC, partition_no DESC, record_offset DESC)
),
snapshot_profiles AS (
    SELECT profile ->> 'email' AS email,
           profile ->> 'customerName' AS customerName,
           profile ->> 'phone' AS phone,
           profile ->> 'birthDay' AS birthDay,
           split_part(birthDay, '-', 1) AS birthYear
    FROM (
        SELECT CASE WHEN try(json_type(member_text)) = 'OBJECT' THEN member_text END AS profile
        FROM set_snapshot
        WHERE set_name = 'Customer'
    )
    WHERE email IS NOT NULL AND birthDay IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY email ORDER BY profile DESC)
),
current_profiles AS (
    SELECT * FROM latest_profiles
    UNION ALL
    SELECT *, NULL FROM snapshot_profiles ANTI JOIN latest_profiles USING (email)
),
risk_pairs AS (
    SELECT customer, score, email, birthYear,
           s.record_time AS score_time, p.record_time AS profile_time
    FROM score_events s JOIN profile_saves p ON customer = email
),
graph_records AS (
    SELECT customer AS key,
           concat('{"customer":', to_json(customer), ',"score":"' || score || '"',
                  ',"email":', to_json(email), ',"birthYear":', to_json(birthYear), '}') AS value
    FROM risk_pairs
),
published_records AS (
    SELECT DISTINCT partition_no, record_offset,
           make_timestamp(epoch_us(record_time)) AS sent_at,
           doc ->> 'customer' AS customer,
           try_cast(doc ->> 'score' AS FLOAT) AS score,
           doc ->> 'birthYear' AS birthYear,
           customer IS NOT NULL AND birthYear IS NOT NULL AND regexp_full_match(
               coalesce(doc ->> 'score', '0'), '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS readable
    FROM (
        SELECT *, try(decode(record_value)) AS payload,
               CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
        FROM graph_feed
    )
),
distinct_tests AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at,
                               make_timestamp(epoch_us(stopped_at)) AS stopped_at)
    FROM step_tests
),
completed_tests AS (
    SELECT *,
           (epoch_us(stopped_at) - epoch_us(started_at)) / 1e6 AS seconds,
           row_number() OVER (PARTITION BY customer ORDER BY started_at, test_id) AS test_no
    FROM distinct_tests
    WHERE customer IS NOT NULL AND stopped_at IS NOT NULL AND len(step_ms) >= 30
)
