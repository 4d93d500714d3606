-- uses: geocode_readings
SELECT * FROM (
    SELECT line_no, interval_ts, facility_code, network_region, [r FOR r IN broken IF r IS NOT NULL] AS reasons
    FROM (
        SELECT *, [
            if(interval_ts IS NULL OR facility_code IS NULL, 'no_null_keys', NULL),
            if(line_no > min(line_no) OVER (PARTITION BY interval_ts, facility_code), 'unique_grain', NULL),
            if(network_region IS NOT NULL AND state IS NULL, 'regions_in_domain', NULL),
            if(interval_ts >= '2026-03-31 00:00:00Z' AND interval_ts < '2026-04-07 00:00:00Z',
               NULL, 'timestamps_in_window'),
            if(emissions_tco2e < 0, 'emissions_non_negative', NULL),
            if(lat IS NULL, 'coords_within_australia', NULL)
        ] AS broken
        FROM geocode_readings
    )
)
WHERE len(reasons) > 0
