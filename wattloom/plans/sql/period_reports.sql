-- uses: raw_to_warehouse, fuel_groups
WITH facts AS (
    SELECT DATE '2026-04-17' + ((timezone('UTC', interval_ts)::DATE - DATE '2026-04-17') // 7 * 7)::INT AS period_start,
           unnest(['grid', 'region', 'fuel_group', 'facility', 'hour']) AS panel,
           unnest(['NEM', network_region, coalesce(fuel_group, 'Other'), facility_code,
                   strftime(timezone('Australia/Sydney', interval_ts), '%H')]) AS item,
           facility_code, power_mw, emissions_tco2e
    FROM raw_to_warehouse
    LEFT JOIN fuel_groups USING (fueltech_id)
    WHERE state IS NOT NULL
), totals AS (
    SELECT period_start, panel, item, count(*) AS n_obs, count(DISTINCT facility_code) AS n_facilities,
           round(sum(power_mw / 12), 6) AS energy_mwh, sum(emissions_tco2e) AS emissions_tco2e
    FROM facts
    GROUP BY ALL
)
SELECT period_start, panel, item,
       row_number() OVER (PARTITION BY period_start, panel ORDER BY energy_mwh DESC NULLS LAST, item) AS position,
       n_obs, n_facilities, energy_mwh, emissions_tco2e,
       if(energy_mwh > 0, emissions_tco2e / energy_mwh, NULL) AS intensity,
       energy_mwh / nullif(max(energy_mwh) FILTER (panel = 'grid') OVER (PARTITION BY period_start), 0) AS energy_share
FROM totals
