-- uses: stream_history_buffer
SELECT *, power_mw / 12 AS energy_mwh, emissions_tco2e / energy_mwh AS intensity
FROM (
    SELECT interval_ts, sum(greatest(power_mw, 0)) AS power_mw, coalesce(sum(emissions_tco2e), 0) AS emissions_tco2e
    FROM stream_history_buffer
    GROUP BY interval_ts
)
WHERE power_mw > 0
