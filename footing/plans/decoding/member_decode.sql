SELECT first_text AS member_json FROM store_writes WHERE set_name = 'Customer'
