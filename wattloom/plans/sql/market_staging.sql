-- uses: market_rows
SELECT line_no, interval_ts, network_region,
       row_number() OVER (PARTITION BY network_region ORDER BY interval_ts, line_no) AS point_no,
       price AS price_aud_mwh, demand AS demand_mw
FROM market_rows
WHERE coalesce(price, demand) IS NOT NULL
