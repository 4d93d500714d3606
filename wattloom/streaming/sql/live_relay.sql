-- uses: compared_readings
SELECT facility_code, count(*) OVER (PARTITION BY facility_code) AS n_received, interval_ts AS event_time,
       facility_name, network_region, fueltech_id, capacity_registered_mw, lat, lon, power_mw, emissions_tco2e
FROM compared_readings
WHERE changed AND facility_code <> ''
QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY interval_ts DESC, line_no DESC) = 1
