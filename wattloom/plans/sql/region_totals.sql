-- uses: archive_rows
SELECT *, if(energy_mwh = 0, 0, emissions_tco2e / energy_mwh) AS intensity
FROM (
    SELECT network_region, count(DISTINCT facility_code) AS n_facilities, sum(greatest(power_mw, 0) / 12) AS energy_mwh,
           coalesce(sum(emissions_tco2e), 0) AS emissions_tco2e
    FROM archive_rows
    WHERE network_region IS NOT NULL
    GROUP BY network_region
)
