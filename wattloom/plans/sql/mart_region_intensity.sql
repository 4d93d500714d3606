-- uses: mart_totals
SELECT network_region, state, n_facilities, mwh AS energy_mwh, mwh / 1000000 AS energy_twh, tco2e AS emissions_tco2e,
       intensity AS intensity_tco2e_mwh, if(mwh <> 0, coalesce(green_mwh, 0) / mwh, NULL) AS renewable_share
FROM mart_totals
WHERE grain = 'region'
