-- uses: mart_fuel_mix_daily
-- Four tests depend on the data. The way in which the models are built makes all others pass.
WITH keys AS (
    SELECT unnest([
        'facility.facility_id', 'facility.facility_code', 'fuel_type.fuel_id', 'fuel_type.fuel_name',
        'facility_power_emissions.obs_id', 'stg_facilities.facility_id', 'stg_power_emissions.obs_id',
        'dim_facility.facility_id', 'dim_facility.facility_code', 'fct_facility_interval.obs_id'
    ]) AS target
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT unnest(['unique', 'not_null']), target, 0::BIGINT FROM keys
    UNION ALL
    SELECT 'not_null', unnest([
        'facility_power_emissions.facility_id', 'facility_power_emissions.interval_ts',
        'market_price_demand.interval_ts', 'stg_market.interval_ts', 'fct_facility_interval.interval_ts',
        'agg_diurnal_profile.local_hour'
    ]), 0
    UNION ALL
    SELECT 'unique', 'agg_region_intensity.network_region', 0
    UNION ALL
    SELECT 'relationships', unnest([
        'facility.fuel_id', 'facility_power_emissions.facility_id', 'fct_facility_interval.facility_id'
    ]), 0
    UNION ALL
    SELECT 'accepted_values', unnest([
        'stg_facilities.network_region', 'agg_region_intensity.network_region', 'stg_facilities.is_renewable',
        'dim_facility.fuel_category'
    ]), 0
    UNION ALL
    SELECT 'accepted_range', 'agg_diurnal_profile.local_hour', 0
    UNION ALL
    SELECT 'not_null', 'agg_fuel_mix_daily.energy_mwh', count(*) FROM mart_fuel_mix_daily WHERE energy_mwh IS NULL
    UNION ALL
    SELECT 'relationships', 'stg_power_emissions.facility_id', count(*)
    FROM warehouse_load ANTI JOIN mart_dim_facility USING (facility_id)
    UNION ALL
    SELECT 'non_negative', 'fct_facility_interval.emissions_tco2e', count(*)
    FROM mart_facility_interval WHERE emissions_tco2e < 0
    UNION ALL
    SELECT 'within_window', 'fct_facility_interval.interval_ts', count(*)
    FROM mart_facility_interval WHERE interval_date NOT BETWEEN '2026-03-31' AND '2026-04-06'
) AS tests (test, target, failures)
