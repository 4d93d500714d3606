-- uses: usable_observations
SELECT facility_code, unit_code, measure, instant AS interval_ts, count(*) - 1 AS n_extra,
       min(amount) AS min_value, max(amount) AS max_value, min(amount) <> max(amount) AS conflicting
FROM usable_observations
WHERE origin = 'delivered' AND facility_code IS NOT NULL AND unit_code IS NOT NULL
GROUP BY facility_code, unit_code, measure, instant
HAVING count(*) > 1
