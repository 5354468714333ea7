SELECT first_element AS encoded FROM store_writes WHERE set_name = 'Customer'
