-- uses: market_readings
SELECT *,
       row_number() OVER (PARTITION BY network_region ORDER BY round(intensity, 9), local_hour)::INT AS clean_rank,
       sum(emissions_tco2e) OVER region / sum(energy_mwh) OVER region AS region_intensity
FROM (
    SELECT network_region, hour(clock)::INT AS local_hour, sum(energy) AS energy_mwh,
           sum(emissions_tco2e) AS emissions_tco2e, sum(emissions_tco2e) / sum(energy) AS intensity
    FROM market_readings
    WHERE power_mw > 0 AND emissions_tco2e IS NOT NULL
    GROUP BY ALL
)
WINDOW region AS (PARTITION BY network_region)
