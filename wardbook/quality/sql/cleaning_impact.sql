WITH judged AS (
    SELECT *, median(number) FILTER (missing < 5) OVER () AS fill,
           is_complete AND fill IS NOT NULL AS is_kept
    FROM typed_billing
)
SELECT strftime(day, '%Y-%m') AS month,
       count(*) AS raw_bills, coalesce(sum(number), 0) AS raw_amount,
       count(*) FILTER (NOT is_kept) AS dropped_bills,
       coalesce(sum(number) FILTER (NOT is_kept), 0) AS dropped_amount,
       count(*) FILTER (is_kept AND number IS NULL) AS filled_bills,
       coalesce(sum(fill) FILTER (is_kept AND number IS NULL), 0) AS filled_amount,
       coalesce(sum(coalesce(number, fill)) FILTER (is_kept), 0) AS clean_amount
FROM judged
WHERE day IS NOT NULL
GROUP BY month
