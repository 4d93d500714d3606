-- uses: stream_decode_messages
-- All lags of each hour in order, against which the monitor's figures can be checked.
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       list_sort(list((epoch_us(received_at) - epoch_us(published_at)) / 1000)) AS lags
FROM stream_decode_messages
JOIN live_messages USING (arrival_no)
WHERE published_at IS NOT NULL
GROUP BY ALL
