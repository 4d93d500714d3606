-- uses: geocode_readings
SELECT network_region, geocode_source, count(*) AS n_rows, count(DISTINCT facility_code) AS n_facilities,
       geocode_source = 'api' OR state IS NOT NULL AS mappable
FROM geocode_readings
GROUP BY network_region, geocode_source, state
