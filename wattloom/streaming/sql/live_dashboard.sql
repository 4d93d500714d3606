-- uses: live_totals, live_leaderboard, live_market_trend, live_fuel_mix_trend, live_intensity_trend
SELECT 'live_map' AS panel, count(*) AS n_rows FROM live_map_snapshot
UNION ALL SELECT 'live_totals', count(*) FROM live_totals
UNION ALL
SELECT 'live_breakdown',
       2 * count(DISTINCT network_region) + count(DISTINCT fueltech_id) FILTER (power_mw > 0)
           + count(DISTINCT fueltech_id) FILTER (emissions_tco2e > 0)
FROM live_map_snapshot
UNION ALL SELECT 'live_leaderboard', count(*) FROM live_leaderboard
UNION ALL SELECT 'live_market_trend', count(*) FROM live_market_trend
UNION ALL SELECT 'live_fuel_mix_trend', count(*) FROM live_fuel_mix_trend
UNION ALL SELECT 'live_intensity_trend', count(*) FROM live_intensity_trend
