SELECT doc ->> 'key' AS set_key, set_name FROM store_writes
