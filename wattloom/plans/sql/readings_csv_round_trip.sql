-- uses: archive_rows
SELECT * EXCLUDE (line_no) REPLACE (
    nullif(facility_code, '') AS facility_code,
    nullif(facility_name, '') AS facility_name,
    nullif(network_region, '') AS network_region,
    nullif(fueltech_id, '') AS fueltech_id
)
FROM archive_rows
