SELECT partition_no, record_offset, doc ->> 'key' AS set_key, set_name,
       doc ->> 'value' AS value, doc ->> 'expiredType' AS expiredType,
       try_cast(doc ->> 'expiredValue' AS BIGINT) AS expiredValue,
       doc ->> 'existType' AS existType,
       try_cast(doc ->> 'ch' AS BOOLEAN) AS ch, try_cast(doc ->> 'incr' AS BOOLEAN) AS incr,
       len(entries)::INTEGER AS members, first_element,
       CASE WHEN json_type(entries[1] -> 'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (entries[1] ->> 'score')::FLOAT END AS first_score
FROM store_writes
