-- uses: stream_decode_messages
SELECT facility_code, arrival_no, count(*) OVER facility AS n_messages, event_time, facility_name, network_region,
       fueltech_id, capacity_registered_mw, lat, lon, power_mw, emissions_tco2e
FROM stream_decode_messages
WHERE status = 'accepted'
WINDOW facility AS (PARTITION BY facility_code)
QUALIFY arrival_no = max(arrival_no) OVER facility
