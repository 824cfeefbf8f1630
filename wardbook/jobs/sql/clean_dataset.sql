SELECT * FROM cleaning_totals
