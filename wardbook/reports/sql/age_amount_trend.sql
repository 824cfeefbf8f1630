SELECT specialization, count(*) AS n,
       if(min(age) < max(age), regr_slope(amount, age), NULL) AS slope,
       if(min(age) < max(age), regr_intercept(amount, age), NULL) AS intercept,
       if(min(age) < max(age) AND min(amount) < max(amount), corr(amount, age), NULL) AS correlation
FROM age_vs_billing
GROUP BY specialization
