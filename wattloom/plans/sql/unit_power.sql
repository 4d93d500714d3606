-- uses: usable_observations
SELECT facility_code, unit_code, instant, avg(amount) AS mw
FROM usable_observations
WHERE origin = 'delivered' AND in_window AND measure = 'power_mw'
  AND facility_code IS NOT NULL AND unit_code IS NOT NULL
GROUP BY ALL
