-- uses: first_readings, facility_dimension
SELECT row_number() OVER (ORDER BY interval_ts, facility_id) AS obs_id, facility_id, interval_ts, power_mw,
       emissions_tco2e
FROM first_readings
JOIN facility_dimension USING (facility_code)
