SELECT * FROM text_updates
WHERE bill_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY changed_at DESC, update_id DESC) = 1
