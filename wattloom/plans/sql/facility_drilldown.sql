-- uses: market_readings
SELECT facility_code, interval_ts, clock AS interval_local, clock::TIME >= '19:00' OR clock::TIME < '06:30' AS is_night,
       power_mw, emissions_tco2e, avg(power_mw) OVER () AS avg_power_mw,
       sum(emissions_tco2e) OVER () AS total_emissions_tco2e,
       count(nullif(emissions_tco2e, 0)) OVER () > 0 AS has_emissions
FROM market_readings
WHERE facility_code = (
    SELECT facility_code FROM market_readings GROUP BY 1 ORDER BY sum(energy) DESC NULLS LAST, 1 LIMIT 1
)
