SELECT *, NULL::BIGINT AS update_id FROM text_billing ANTI JOIN winning_updates USING (bill_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, is_deleted) FROM winning_updates WHERE NOT is_deleted
