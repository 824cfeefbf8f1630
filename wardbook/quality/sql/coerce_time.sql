SELECT raw_value, clock AS parsed, n FROM spelling_counts WHERE column_name = 'appointment_time'
