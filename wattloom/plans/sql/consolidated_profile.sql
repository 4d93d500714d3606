-- uses: raw_to_warehouse
WITH wide AS (
    SELECT * EXCLUDE (obs_id, facility_id, state, geocode_source) FROM raw_to_warehouse
), present AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM wide)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present
), different AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS('interval_ts|facility_|network_region|fueltech_id')) FROM wide)
    ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
), span AS (
    SELECT 'interval_ts' AS column_name, min(interval_ts) AS first_ts, max(interval_ts) AS last_ts FROM wide
), described AS (
    SELECT column_name, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max_value
    FROM wide UNPIVOT (value FOR column_name IN (power_mw, emissions_tco2e))
    GROUP BY column_name
)
SELECT column_name, n_rows, n_rows - n_present AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
       * EXCLUDE (column_name, n_rows, n_present)
FROM present
LEFT JOIN different USING (column_name)
LEFT JOIN span USING (column_name)
LEFT JOIN described USING (column_name)
WHERE n_rows > 0
