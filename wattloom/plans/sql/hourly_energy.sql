-- uses: market_readings
-- Every local hour with every fuel group that occurs.
SELECT hour_local, fuel_group, coalesce(gwh, 0) AS gwh
FROM (
    SELECT hour_local, unnest((SELECT list(DISTINCT fuel_group) FROM market_readings)) AS fuel_group
    FROM (SELECT DISTINCT date_trunc('hour', clock) AS hour_local FROM market_readings)
)
LEFT JOIN (
    SELECT date_trunc('hour', clock) AS hour_local, fuel_group, sum(energy) / 1000 AS gwh
    FROM market_readings GROUP BY ALL
) USING (hour_local, fuel_group)
