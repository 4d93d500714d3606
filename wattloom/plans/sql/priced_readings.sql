-- uses: market_readings, final_market_rows
SELECT r.*, price, demand
FROM market_readings r
ASOF LEFT JOIN final_market_rows m ON m.network_region = r.network_region AND r.interval_ts >= m.interval_ts
