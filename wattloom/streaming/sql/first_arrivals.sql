-- uses: stream_decode_messages
SELECT *
FROM stream_decode_messages
WHERE event_time IS NOT NULL
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY facility_code, event_time)
