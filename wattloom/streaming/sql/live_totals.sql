-- uses: live_map_snapshot, stream_counters, final_market_rows
WITH figures AS (
    SELECT count(*) AS n_facilities,
           coalesce(sum(power_mw) FILTER (power_mw > 0), 0) AS generation_mw,
           coalesce(sum(emissions_tco2e), 0) AS emissions_tco2e,
           coalesce(100 * sum(power_mw) FILTER (power_mw > 0 AND fueltech_id IN (
               'solar_utility', 'solar_rooftop', 'solar', 'wind', 'hydro', 'pumps',
               'bioenergy_biomass', 'bioenergy_biogas'
           )) / generation_mw, 0) AS clean_share_pct,
           (SELECT last_event_time FROM stream_counters) AS event_time
    FROM live_map_snapshot
)
SELECT figures.*, price, demand
FROM figures
ASOF LEFT JOIN (FROM final_market_rows WHERE network_region = 'NEM') ON event_time >= interval_ts
