-- uses: market_rows
SELECT * FROM market_rows
QUALIFY row_number() OVER (PARTITION BY network_region, interval_ts ORDER BY line_no DESC) = 1
