SELECT if(COLUMNS(*) IN (SELECT token FROM missing_tokens), NULL, COLUMNS(*)) FROM appointments
