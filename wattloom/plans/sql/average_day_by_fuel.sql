-- uses: market_readings
WITH cells AS (
    SELECT hour(clock)::INT AS local_hour, fuel_group,
           sum(energy) / count(DISTINCT timezone('UTC', interval_ts)::DATE) AS mwh
    FROM market_readings
    GROUP BY ALL
), grid AS (
    SELECT local_hour, fuel_group, coalesce(mwh, 0) AS mwh_per_hour,
           max(coalesce(mwh, 0)) OVER (PARTITION BY fuel_group) AS peak
    FROM (SELECT DISTINCT local_hour, unnest((SELECT list(DISTINCT fuel_group) FROM cells)) AS fuel_group FROM cells)
    LEFT JOIN cells USING (local_hour, fuel_group)
)
SELECT local_hour, fuel_group, mwh_per_hour,
       local_hour = min(local_hour) FILTER (peak - mwh_per_hour <= 1e-6) OVER (PARTITION BY fuel_group) AS is_peak
FROM grid
