SELECT partition_no, record_offset, record_time, customerName, email, phone, birthDay
FROM parsed_writes
WHERE set_name = 'Customer' AND (email IS NULL OR birthDay IS NULL)
