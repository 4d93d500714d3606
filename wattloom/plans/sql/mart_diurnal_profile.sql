-- uses: mart_totals
SELECT local_hour, fuel_category, n_observations, avg_power_mw, mwh AS energy_mwh, tco2e AS emissions_tco2e
FROM mart_totals
WHERE grain = 'hour'
