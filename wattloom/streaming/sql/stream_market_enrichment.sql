-- uses: stream_decode_messages, final_market_rows
SELECT arrival_no, facility_code, m.network_region, event_time, network.interval_ts AS market_ts, network.price,
       network.demand, own.interval_ts AS region_market_ts, own.price AS region_price
FROM (FROM stream_decode_messages WHERE event_time IS NOT NULL) m
ASOF LEFT JOIN (FROM final_market_rows WHERE network_region = 'NEM') network ON event_time >= network.interval_ts
ASOF LEFT JOIN final_market_rows own ON own.network_region = m.network_region AND event_time >= own.interval_ts
