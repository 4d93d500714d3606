-- uses: unit_power
SELECT *, ceil((epoch_us(next_seen_ts) - epoch_us(last_seen_ts)) / 300e6)::BIGINT - 1 AS missing_intervals
FROM (
    SELECT facility_code, unit_code, instant AS last_seen_ts,
           lead(instant) OVER (PARTITION BY facility_code, unit_code ORDER BY instant) AS next_seen_ts
    FROM unit_power
)
WHERE next_seen_ts > last_seen_ts + INTERVAL 5 MINUTE
