-- uses: mart_fuel_mix_daily, mart_region_intensity, mart_diurnal_profile, market_staging
SELECT * FROM (
    SELECT 'stg_facilities', 'view', count(*), NULL::DOUBLE, NULL::DOUBLE FROM mart_dim_facility
    UNION ALL
    SELECT 'stg_power_emissions', 'view', count(*), sum(power_mw) / 12, sum(emissions_tco2e) FROM warehouse_load
    UNION ALL
    SELECT 'stg_market', 'view', count(*), NULL, NULL FROM market_staging
    UNION ALL
    SELECT 'dim_facility', 'table', count(*), NULL, NULL FROM mart_dim_facility
    UNION ALL
    SELECT 'fct_facility_interval', 'table', count(*), sum(energy_mwh), sum(emissions_tco2e) FROM mart_facility_interval
    UNION ALL
    SELECT 'agg_fuel_mix_daily', 'table', count(*), sum(energy_mwh), sum(emissions_tco2e) FROM mart_fuel_mix_daily
    UNION ALL
    SELECT 'agg_region_intensity', 'table', count(*), sum(energy_mwh), sum(emissions_tco2e) FROM mart_region_intensity
    UNION ALL
    SELECT 'agg_diurnal_profile', 'table', count(*), sum(energy_mwh), sum(emissions_tco2e) FROM mart_diurnal_profile
) AS models (model, kind, n_rows, energy_mwh, emissions_tco2e)
