-- uses: market_readings
WITH lines (source, is_subtotal, mwh, tco2e) AS (
    SELECT fuel_group, false, sum(energy), sum(emissions_tco2e) FROM market_readings GROUP BY fuel_group
    UNION ALL
    SELECT 'Renewables', true, sum(energy), sum(emissions_tco2e)
    FROM market_readings WHERE fuel_group IN ('Bioenergy', 'Hydro', 'Wind', 'Solar')
    UNION ALL
    SELECT 'Fossils', true, sum(energy), sum(emissions_tco2e)
    FROM market_readings WHERE fuel_group IN ('Coal', 'Gas', 'Distillate')
)
SELECT source,
       list_position(['Coal', 'Gas', 'Distillate', 'Bioenergy', 'Hydro', 'Wind', 'Solar', 'Storage', 'Other',
                      'Renewables', 'Fossils'], source) AS position,
       is_subtotal,
       coalesce(mwh / 1000, 0) AS energy_gwh,
       coalesce(100 * mwh / (SELECT nullif(sum(energy), 0) FROM market_readings), 0) AS energy_pct,
       coalesce(tco2e / 1000, 0) AS emissions_kt,
       coalesce(100 * tco2e / (SELECT nullif(sum(emissions_tco2e), 0) FROM market_readings), 0) AS emissions_pct
FROM lines
