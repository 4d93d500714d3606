-- uses: priced_readings
WITH mix AS (
    SELECT network_region, interval_ts, sum(greatest(power_mw, 0)) AS generation_mw,
           sum(greatest(-power_mw, 0)) AS charging_mw,
           sum(if(regexp_matches(fueltech_id, '^(hydro$|wind|solar|bioenergy)'), greatest(power_mw, 0), 0))
               / nullif(generation_mw, 0) AS renewable_share,
           min(price) AS price, min(demand) AS demand
    FROM priced_readings
    GROUP BY network_region, interval_ts
)
SELECT mix.*, earlier.generation_mw AS generation_hour_ago_mw
FROM mix
LEFT JOIN mix earlier
    ON earlier.network_region = mix.network_region AND earlier.interval_ts = mix.interval_ts - INTERVAL 60 MINUTE
