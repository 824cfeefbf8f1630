SELECT * FROM bed_census WHERE beds > 0 AND occupied >= 0
QUALIFY row_number() OVER (PARTITION BY ward_id, census_date ORDER BY reading_id DESC) = 1
