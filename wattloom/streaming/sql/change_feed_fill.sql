-- uses: last_arrivals
WITH marks AS (
    SELECT facility_code, to_timestamp(300 * unnest(generate_series(opens, closes))) AS interval_ts
    FROM (
        SELECT facility_code, ceil(epoch(min(event_time)) / 300)::BIGINT AS opens,
               floor(epoch(max(event_time)) / 300)::BIGINT AS closes
        FROM last_arrivals
        GROUP BY facility_code
    )
)
SELECT marks.*, event_time AS source_ts, event_time < interval_ts AS is_filled, power_mw, emissions_tco2e
FROM marks
ASOF JOIN last_arrivals m ON m.facility_code = marks.facility_code AND interval_ts >= event_time
WHERE interval_ts <= event_time + INTERVAL 60 MINUTE
