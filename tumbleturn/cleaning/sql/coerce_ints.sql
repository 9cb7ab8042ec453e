SELECT * EXCLUDE (status, float_value) FROM coerce_numbers WHERE field <> 'time_taken'
