-- uses: mart_facility_interval, market_regions, fuel_groups
WITH output AS (
    SELECT facility_id, count(*) AS n, avg(power_mw) AS mean_mw, max(power_mw) AS peak_mw, sum(energy_mwh) AS mwh,
           sum(emissions_tco2e) AS tco2e,
           greatest((max(max(epoch(interval_ts))) OVER () - min(min(epoch(interval_ts))) OVER ()) / 3600, 1) AS hours
    FROM mart_facility_interval
    GROUP BY facility_id
)
SELECT facility_code, facility_name, network_region, state, fueltech_id, coalesce(fuel_group, 'Other') AS fuel_group,
       fuel_category, capacity_registered_mw, if(lost, centroid_lat, lat) AS lat, if(lost, centroid_lon, lon) AS lon,
       if(lost, 'region centroid', 'API catalogue') AS geocode_source, coalesce(n, 0) AS n_obs,
       mean_mw AS avg_power_mw, peak_mw AS peak_power_mw, mwh AS energy_mwh, tco2e AS emissions_tco2e,
       if(mwh > 0, tco2e / mwh, NULL) AS intensity,
       if(capacity_registered_mw > 0, mwh / capacity_registered_mw / hours, NULL) AS capacity_factor
FROM (SELECT *, lat IS NULL OR lon IS NULL AS lost FROM mart_dim_facility)
JOIN market_regions USING (network_region, state)
LEFT JOIN fuel_groups USING (fueltech_id)
LEFT JOIN output USING (facility_id)
