-- uses: raw_to_warehouse, mart_dim_facility
WITH facts AS (
    SELECT d.*, timezone('UTC', interval_ts)::DATE AS day, hour(timezone('Australia/Sydney', interval_ts)) AS hour
    FROM raw_to_warehouse
    JOIN mart_dim_facility d USING (facility_id)
), sizes (asset, n) AS (
    SELECT 'catalogue_units', count(*) FROM catalogue_units
    UNION ALL SELECT 'consolidated', count(*) FROM raw_to_warehouse
    UNION ALL SELECT 'fuel_type', count(*) FROM fuel_type_dimension
    UNION ALL SELECT 'facility', count(*) FROM facility_dimension
    UNION ALL SELECT 'facility_power_emissions', count(*) FROM raw_to_warehouse
    UNION ALL SELECT 'market_price_demand', count(*) FROM market_series
    UNION ALL SELECT 'dim_facility', count(*) FROM mart_dim_facility
    UNION ALL SELECT 'fct_facility_interval', count(*) FROM facts
    UNION ALL SELECT 'agg_fuel_mix_daily', count(DISTINCT (day, fueltech_id)) FROM facts
    UNION ALL SELECT 'agg_region_intensity', count(DISTINCT network_region) FROM facts
    UNION ALL SELECT 'agg_diurnal_profile', count(DISTINCT (hour, fuel_category)) FROM facts
)
SELECT asset,
       if(asset = 'catalogue_units' OR passed, 'built', 'skipped') AS status,
       if(status = 'built', n, NULL) AS n_rows
FROM (SELECT *, EXISTS (FROM raw_to_warehouse) AS passed FROM sizes)
