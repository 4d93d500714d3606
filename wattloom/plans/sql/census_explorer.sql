-- uses: station_census
SELECT station_id, station_name, state, primary_fuel, reporting_year, production_mwh,
       4 + sqrt(greatest(production_mwh, 0)) / 18 AS marker_size,
       row_number() OVER (ORDER BY production_mwh DESC NULLS LAST, station_id) AS position
FROM station_census
WHERE state IN ('NSW', 'QLD', 'VIC', 'WA')
  AND primary_fuel IN ('Black Coal', 'Natural Gas', 'Diesel', 'Wind', 'Solar', 'Unknown')
