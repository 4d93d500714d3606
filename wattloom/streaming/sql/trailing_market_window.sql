-- uses: stream_decode_messages, market_rows
WITH windows AS (
    SELECT event_time, count(interval_ts) AS n_points, min(interval_ts) AS first_ts, max(interval_ts) AS last_ts,
           avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
           avg(demand) AS avg_demand, max(demand) AS max_demand
    FROM (SELECT DISTINCT event_time FROM stream_decode_messages)
    LEFT JOIN (FROM market_rows WHERE network_region = 'NEM')
        ON interval_ts BETWEEN event_time - INTERVAL 6 HOUR AND event_time
    GROUP BY event_time
)
SELECT arrival_no, facility_code, windows.* FROM stream_decode_messages JOIN windows USING (event_time)
