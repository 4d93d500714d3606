-- uses: compared_readings
SELECT line_no, interval_ts, facility_code, power_mw, emissions_tco2e FROM compared_readings WHERE changed
