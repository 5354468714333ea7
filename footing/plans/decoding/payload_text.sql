SELECT try(decode(record_key)) AS key, payload AS value FROM score_records
