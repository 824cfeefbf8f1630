WITH states AS (
    SELECT bill_id, changed_at, update_id,
           if(is_deleted, 'DELETED', coalesce(upper(trimmed), 'UNKNOWN')) AS bill_state,
           lag(bill_state) OVER (PARTITION BY bill_id ORDER BY changed_at, update_id) AS previous
    FROM text_updates LEFT JOIN readings ON raw_value = payment_status
    WHERE bill_id IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (bill_state IS DISTINCT FROM previous)
               OVER (PARTITION BY bill_id ORDER BY changed_at, update_id))::INTEGER AS period_number
    FROM states
)
SELECT bill_id, period_number, bill_state, min(changed_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY bill_id ORDER BY period_number) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS num_updates
FROM numbered
GROUP BY bill_id, period_number, bill_state
