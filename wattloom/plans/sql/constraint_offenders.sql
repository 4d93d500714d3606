WITH codes AS (SELECT unnest([code, facility_code]) AS facility_code FROM facility_catalogue)
SELECT test, target, offending_value, count(*) AS n_rows
FROM (
    SELECT 'unique', 'facility_catalogue.code', code FROM facility_catalogue WHERE code IS NOT NULL
    UNION ALL
    SELECT 'unique', 'power_stations.station_name', station_name FROM power_stations WHERE station_name IS NOT NULL
    UNION ALL
    SELECT 'not_null', 'unit_observations.facility_code', NULL FROM unit_observations WHERE facility_code IS NULL
    UNION ALL
    SELECT 'not_null', 'facility_readings.interval_ts', NULL FROM facility_readings WHERE interval_ts IS NULL
    UNION ALL
    SELECT 'accepted_values', 'facility_readings.network_region', network_region
    FROM facility_readings WHERE network_region NOT IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')
    UNION ALL
    SELECT 'accepted_values', 'unit_observations.metric', metric
    FROM unit_observations WHERE metric NOT IN ('power', 'emissions')
    UNION ALL
    SELECT 'accepted_range', 'annual_reports.fy_start', fy_start::TEXT
    FROM annual_reports WHERE fy_start NOT BETWEEN 2015 AND 2024
    UNION ALL
    SELECT 'relationships', 'unit_observations.facility_code', facility_code
    FROM unit_observations ANTI JOIN codes USING (facility_code) WHERE facility_code IS NOT NULL
    UNION ALL
    SELECT 'relationships', 'facility_readings.facility_code', facility_code
    FROM facility_readings ANTI JOIN codes USING (facility_code) WHERE facility_code IS NOT NULL
    UNION ALL
    SELECT 'relationships', 'annual_reports.station_name', station_name
    FROM annual_reports ANTI JOIN power_stations USING (station_name) WHERE station_name IS NOT NULL
) AS suspects (test, target, offending_value)
GROUP BY ALL
HAVING test <> 'unique' OR count(*) > 1
