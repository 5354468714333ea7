SELECT customerName, email, phone, birthDay FROM parsed_writes WHERE set_name = 'Customer'
