SELECT table_name, nulls_after, is_clean FROM cleaning_totals
