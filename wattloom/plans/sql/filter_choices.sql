SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY choice)::INT AS position
FROM (
    SELECT 'network_region', network_region FROM facility_readings
    UNION SELECT 'fueltech_id', fueltech_id FROM facility_readings
    UNION SELECT 'state', state FROM power_stations
    UNION SELECT 'primary_fuel', primary_fuel FROM annual_reports
) AS choices (filter_name, choice)
WHERE choice IS NOT NULL
