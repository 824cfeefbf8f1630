SELECT specialization, month, count(*) AS num_appointments,
       count(*) FILTER (state = 'completed') AS completed,
       count(*) FILTER (state = 'no-show') AS no_shows,
       count(*) FILTER (state = 'cancelled') AS cancelled,
       count(*) FILTER (state NOT IN ('completed', 'no-show', 'cancelled')) AS other_status,
       no_shows / nullif(completed + no_shows, 0) AS no_show_rate
FROM labelled_appointments
GROUP BY specialization, month
