-- uses: mart_totals
SELECT interval_date, fuel_category, fueltech_id, is_renewable, n_observations, n_facilities,
       mwh AS energy_mwh, tco2e AS emissions_tco2e, intensity AS intensity_tco2e_mwh
FROM mart_totals
WHERE grain = 'day'
