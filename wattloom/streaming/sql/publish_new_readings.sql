-- uses: archive_rows
SELECT row_number() OVER (ORDER BY interval_ts, facility_code, line_no) AS seq,
       replace(strftime(timezone('UTC', interval_ts), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       facility_code, 'NEM' AS network_id, facility_name, network_region, fueltech_id,
       nullif(nullif(COLUMNS(['capacity_registered_mw', 'lat', 'lon', 'power_mw', 'emissions_tco2e']), 'inf'), '-inf')
FROM archive_rows
WHERE facility_code IS NOT NULL AND interval_ts > '2026-04-01 00:00:00Z'
