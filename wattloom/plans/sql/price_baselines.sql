-- uses: final_market_rows
-- The rows of the price forecast, without the forecast itself.
WITH prices AS (FROM final_market_rows WHERE price IS NOT NULL)
SELECT now.network_region, now.interval_ts, now.price, known.price AS baseline_price
FROM prices now
ASOF LEFT JOIN prices known
    ON known.network_region = now.network_region AND now.interval_ts - INTERVAL 60 MINUTE >= known.interval_ts
WHERE now.interval_ts >= '2026-05-12 01:00:00Z'
