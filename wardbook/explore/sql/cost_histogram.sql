WITH span AS (
    SELECT if(min(cost) = max(cost), 0.5, 0) AS margin,
           min(cost) - margin AS lo, max(cost) + margin AS hi
    FROM clean_treatments HAVING count(cost) > 0
), bins AS (
    SELECT i::INTEGER AS bin, lo + i * ((hi - lo) / 40) AS bin_lo,
           if(i = 39, hi, lo + (i + 1) * ((hi - lo) / 40)) AS bin_hi
    FROM span, range(40) AS numbers(i)
)
SELECT bin, bin_lo, bin_hi, count(cost) AS n
FROM bins LEFT JOIN clean_treatments ON cost >= bin_lo AND (cost < bin_hi OR bin = 39)
GROUP BY ALL
