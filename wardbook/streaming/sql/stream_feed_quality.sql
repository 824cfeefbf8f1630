SELECT changed_at::DATE AS change_date, count(*) AS num_updates,
       count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates,
       sum(missing)::BIGINT AS missing_cells, count(*) FILTER (missing > 0) AS incomplete_updates
FROM (
    SELECT *, if(is_deleted, 0, 7 - list_count([
        bill_id, patient_id, treatment_id, bill_date, amount, payment_method, payment_status
    ])) AS missing
    FROM text_updates
)
GROUP BY change_date
