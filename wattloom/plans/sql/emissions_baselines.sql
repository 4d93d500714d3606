-- uses: first_readings
-- The rows of the emissions forecast, without the forecast itself.
WITH thermal AS (
    FROM first_readings WHERE regexp_matches(fueltech_id, '^(coal|gas|distillate)') AND emissions_tco2e >= 0
)
SELECT now.facility_code, now.interval_ts, now.emissions_tco2e, known.emissions_tco2e AS baseline_tco2e
FROM thermal now
JOIN thermal known
    ON known.facility_code = now.facility_code AND known.interval_ts = now.interval_ts - INTERVAL 60 MINUTE
WHERE now.interval_ts >= '2026-04-05 01:00:00Z'
