-- uses: usable_observations
SELECT origin,
       instant AS interval_ts,
       facility_code,
       sum(amount) FILTER (measure = 'power_mw') AS power_mw,
       sum(amount) FILTER (measure = 'emissions_tco2e') AS emissions_tco2e,
       count(*) AS n_points
FROM usable_observations
WHERE in_window AND facility_code IS NOT NULL
GROUP BY origin, instant, facility_code
