SELECT ward_id, min(census_date) AS first_date, max(census_date) AS last_date,
       count(*)::INTEGER AS num_days, max(occupied / beds) AS peak_occupancy
FROM (SELECT *, census_date - (row_number() OVER (PARTITION BY ward_id ORDER BY census_date))::INTEGER AS run
      FROM daily_census WHERE 100 * occupied::BIGINT > 85 * beds::BIGINT)
GROUP BY ward_id, run
