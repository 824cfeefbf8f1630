WITH span AS (
    SELECT if(min(amount) = max(amount), 0.5, 0) AS margin,
           min(amount) - margin AS lo, max(amount) + margin AS hi,
           avg(amount) AS mean, median(amount) AS median
    FROM clean_billing HAVING count(*) > 0
), bins AS (
    SELECT i::INTEGER AS bin, lo + i * ((hi - lo) / 40) AS bin_lo,
           if(i = 39, hi, lo + (i + 1) * ((hi - lo) / 40)) AS bin_hi, mean, median
    FROM span, range(40) AS numbers(i)
)
SELECT bin, bin_lo, bin_hi, count(amount) AS num_bills, mean, median
FROM bins LEFT JOIN clean_billing ON amount >= bin_lo AND (amount < bin_hi OR bin = 39)
GROUP BY ALL
