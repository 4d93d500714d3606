-- uses: market_readings
WITH regions AS (
    SELECT network_region, if(sum(energy) > 0, sum(emissions_tco2e) / sum(energy), NULL) AS intensity
    FROM market_readings
    GROUP BY network_region
)
SELECT a.network_region, b.network_region AS other_region, a.intensity, b.intensity AS other_intensity,
       if(b.intensity = 0, a.intensity * 0, a.intensity / b.intensity) AS ratio
FROM regions a
JOIN regions b ON a.network_region <> b.network_region
