-- uses: archive_rows
SELECT fueltech_id, mwh AS energy_mwh, tco2e AS emissions_tco2e,
       100 * mwh / nullif(sum(mwh) OVER (), 0) AS energy_pct,
       100 * tco2e / nullif(sum(tco2e) OVER (), 0) AS emissions_pct,
       intensity,
       row_number() OVER (ORDER BY mwh DESC, fueltech_id)::INT AS energy_rank,
       row_number() OVER (ORDER BY intensity DESC, fueltech_id)::INT AS intensity_rank
FROM (
    SELECT fueltech_id, sum(greatest(power_mw, 0) / 12) AS mwh, coalesce(sum(emissions_tco2e), 0) AS tco2e,
           if(mwh = 0, 0, tco2e / mwh) AS intensity
    FROM archive_rows
    WHERE fueltech_id IS NOT NULL
    GROUP BY fueltech_id
)
