-- uses: market_readings
SELECT *, if(grid_intensity = 0, 0, intensity / grid_intensity) AS ratio_to_grid
FROM (
    SELECT fueltech_id, fuel_group, sum(energy) AS energy_mwh, sum(emissions_tco2e) / sum(energy) AS intensity,
           (SELECT coalesce(sum(emissions_tco2e) / nullif(sum(energy), 0), 0) FROM market_readings) AS grid_intensity
    FROM market_readings
    GROUP BY fueltech_id, fuel_group
)
WHERE energy_mwh > 1000
