-- Each update once, with the missing cells of its bill as null.
SELECT DISTINCT update_id, changed_at, received_at, is_deleted,
       if(COLUMNS('^(bill|patient|treatment|amount|payment)') IN (SELECT token FROM missing_tokens),
          NULL, COLUMNS('^(bill|patient|treatment|amount|payment)'))
FROM billing_updates
