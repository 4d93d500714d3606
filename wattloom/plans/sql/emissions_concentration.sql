-- uses: market_readings
SELECT facility_code, row_number() OVER so_far AS position, tco2e AS emissions_tco2e, mwh AS energy_mwh,
       sum(tco2e) OVER so_far / sum(tco2e) OVER () AS cum_emissions_share,
       sum(mwh) OVER so_far / nullif(sum(mwh) OVER (), 0) AS cum_energy_share
FROM (
    SELECT facility_code, round(sum(emissions_tco2e), 6) AS tco2e, coalesce(sum(energy), 0) AS mwh
    FROM market_readings
    GROUP BY facility_code
)
WHERE tco2e > 0
WINDOW so_far AS (ORDER BY tco2e DESC, facility_code)
