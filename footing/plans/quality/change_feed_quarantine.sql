SELECT partition_no, record_offset,
       CASE WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty_payload'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN set_name IS NULL THEN 'bad_key'
            WHEN set_name <> 'Customer' THEN NULL
            WHEN entries IS NULL OR len(entries) = 0 THEN 'no_member'
            WHEN try(from_base64(first_element)) IS NULL THEN 'bad_element'
            WHEN profile IS NULL THEN 'bad_profile'
            WHEN email IS NULL THEN 'no_email'
            WHEN birthDay IS NULL THEN 'no_birth_day' END AS reason
FROM parsed_writes
WHERE reason IS NOT NULL
