SELECT month, sum(amount) AS revenue FROM analysis_table GROUP BY month
