SELECT report_name, count(is_row) AS row_count, sum(figure) AS total,
       min(figure) AS smallest, max(figure) AS largest
FROM (VALUES
    (1, 'revenue_trend'), (2, 'new_patients_trend'), (3, 'top_doctors_by_revenue'),
    (4, 'appointments_by_specialization'), (5, 'payment_status_by_method'),
    (6, 'appointment_heatmap'), (7, 'billing_distribution'), (8, 'age_vs_billing'),
    (9, 'age_by_gender')
) AS reports(place, report_name)
LEFT JOIN (
    SELECT 1 AS place, true AS is_row, revenue AS figure FROM revenue_trend
    UNION ALL SELECT 2, true, new_patients FROM new_patients_trend
    UNION ALL SELECT 3, true, revenue FROM top_doctors_by_revenue
    UNION ALL SELECT 4, true, num_appointments FROM appointments_by_specialization
    UNION ALL SELECT 5, true, num_bills FROM payment_status_by_method
    UNION ALL SELECT 6, true, num_appointments FROM appointment_heatmap
    UNION ALL SELECT 7, true, num_bills FROM billing_distribution
    UNION ALL SELECT 8, true, amount FROM age_vs_billing
    UNION ALL SELECT 9, true, n FROM age_by_gender
) USING (place)
GROUP BY report_name
