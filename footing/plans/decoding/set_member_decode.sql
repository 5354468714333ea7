SELECT partition_no, record_offset, set_name, member_no::INTEGER AS member_no,
       try(decode(member)) AS member_text, octet_length(member)::INTEGER AS member_bytes,
       member_score::FLOAT AS member_score
FROM written_members
