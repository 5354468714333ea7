SELECT feed, topic, partition_no, record_offset, record_time,
       try(decode(record_key)) AS key, payload AS value
FROM all_records
