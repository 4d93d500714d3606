-- uses: stream_decode_messages
SELECT count(*) AS n_messages,
       count(*) FILTER (status = 'accepted') AS n_received,
       count(*) FILTER (status = 'decode_error') AS n_decode_errors,
       count(*) FILTER (status = 'no_facility') AS n_no_facility,
       count(facility_code) - count(event_time) AS n_bad_time,
       last(event_time ORDER BY arrival_no) FILTER (status = 'accepted') AS last_event_time,
       max(event_time) AS max_event_time
FROM stream_decode_messages
