SELECT partition_no, record_offset,
       CASE WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty_payload'
            WHEN doc IS NULL THEN 'bad_json'
            ELSE concat_ws(',',
                           CASE WHEN customer IS NULL THEN 'no_customer' END,
                           CASE WHEN score IS NULL THEN 'no_score' END,
                           CASE WHEN risk_time IS NULL THEN 'bad_date' END) END AS reasons
FROM score_events
WHERE reasons <> ''
