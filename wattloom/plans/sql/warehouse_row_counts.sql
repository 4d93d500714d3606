-- uses: warehouse_load, fuel_type_dimension
SELECT 'fuel_type' AS table_name, count(*) AS n_rows FROM fuel_type_dimension
UNION ALL SELECT 'facility', count(*) FROM facility_dimension
UNION ALL SELECT 'facility_power_emissions', count(*) FROM warehouse_load
UNION ALL SELECT 'market_price_demand', count(*) FROM market_series
