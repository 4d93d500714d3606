-- uses: first_arrivals, warehouse_load
SELECT (SELECT count(*) FROM warehouse_load) + row_number() OVER (ORDER BY arrival_no) AS obs_id,
       d.facility_id, event_time AS interval_ts, power_mw, emissions_tco2e
FROM first_arrivals
JOIN facility_dimension d USING (facility_code)
ANTI JOIN warehouse_load stored ON stored.facility_id = d.facility_id AND stored.interval_ts = event_time
