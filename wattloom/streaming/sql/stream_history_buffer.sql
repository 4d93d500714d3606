-- uses: last_arrivals
SELECT event_time AS interval_ts, facility_code, arrival_no, network_region, fueltech_id, power_mw, emissions_tco2e
FROM last_arrivals
QUALIFY dense_rank() OVER (ORDER BY event_time DESC) <= 288
