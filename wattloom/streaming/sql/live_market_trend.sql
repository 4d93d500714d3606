-- uses: stream_counters, market_rows
SELECT line_no, interval_ts, price, demand
FROM market_rows
JOIN stream_counters ON interval_ts BETWEEN last_event_time - INTERVAL 6 HOUR AND last_event_time
WHERE network_region = 'NEM'
