SELECT column_name, raw_value, day AS parsed, n FROM spelling_counts WHERE column_name LIKE '%date%'
