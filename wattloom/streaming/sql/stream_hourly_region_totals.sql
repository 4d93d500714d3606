-- uses: first_arrivals
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, network_region, count(*) AS n_readings,
       sum(power_mw) / 12 AS energy_mwh, sum(emissions_tco2e) AS emissions_tco2e
FROM first_arrivals
GROUP BY ALL
