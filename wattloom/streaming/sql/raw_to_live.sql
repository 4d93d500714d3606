-- uses: raw_to_warehouse
WITH changes AS (
    FROM raw_to_warehouse
    WINDOW series AS (PARTITION BY facility_code ORDER BY interval_ts)
    QUALIFY row_number() OVER series = 1
        OR round(power_mw, 6) IS DISTINCT FROM round(lag(power_mw) OVER series, 6)
        OR round(emissions_tco2e, 6) IS DISTINCT FROM round(lag(emissions_tco2e) OVER series, 6)
)
SELECT row_number() OVER (ORDER BY interval_ts, facility_code) AS seq, interval_ts AS event_time,
       * EXCLUDE (obs_id, facility_id, interval_ts, state, geocode_source)
FROM changes
