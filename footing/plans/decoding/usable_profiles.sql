SELECT partition_no, record_offset, record_time, customerName, email, phone, birthDay, birthYear
FROM profile_saves
