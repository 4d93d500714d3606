-- uses: mart_facility_interval
-- The fact mart totalled by day and technology, by region, and by hour and category.
SELECT CASE 0 WHEN grouping(interval_date) THEN 'day' WHEN grouping(state) THEN 'region' ELSE 'hour' END AS grain,
       interval_date, fuel_category, fueltech_id, is_renewable, network_region, state, local_hour,
       count(*) AS n_observations, count(DISTINCT facility_code) AS n_facilities, avg(power_mw) AS avg_power_mw,
       sum(power_mw) / 12 AS mwh, sum(emissions_tco2e) AS tco2e, sum(power_mw * is_renewable::INT) / 12 AS green_mwh,
       if(mwh > 0, tco2e / mwh, NULL) AS intensity
FROM mart_facility_interval
GROUP BY GROUPING SETS (
    (interval_date, fuel_category, fueltech_id, is_renewable), (network_region, state), (local_hour, fuel_category)
)
