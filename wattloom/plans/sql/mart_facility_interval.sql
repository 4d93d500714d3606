-- uses: warehouse_load, mart_dim_facility
SELECT obs_id, interval_ts, timezone('Australia/Sydney', interval_ts) AS interval_local,
       timezone('UTC', interval_ts)::DATE AS interval_date, hour(interval_local)::INT AS local_hour,
       facility_id, facility_code, facility_name, network_region, state, fueltech_id, fuel_category, is_renewable,
       capacity_registered_mw, lat, lon, power_mw, power_mw / 12 AS energy_mwh, emissions_tco2e,
       if(power_mw > 0, emissions_tco2e / energy_mwh, NULL) AS intensity_tco2e_mwh
FROM warehouse_load
JOIN mart_dim_facility USING (facility_id)
