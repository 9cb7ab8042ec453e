SELECT * EXCLUDE (status, int_value) FROM coerce_numbers WHERE field = 'time_taken'
