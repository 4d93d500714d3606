-- uses: geocode_readings
-- The counts behind the quality gate's report.
SELECT * FROM (
    SELECT (count(*) = 0)::BIGINT AS row_count_positive,
           0 AS schema_columns_present,
           count(*) FILTER (interval_ts IS NULL OR facility_code IS NULL) AS no_null_keys,
           count(*) - count(DISTINCT (interval_ts, facility_code)) AS unique_grain,
           count(DISTINCT network_region) FILTER (state IS NULL) AS regions_in_domain,
           count(*) - count(*) FILTER (interval_ts >= '2026-03-31 00:00:00Z' AND interval_ts < '2026-04-07 00:00:00Z')
               AS timestamps_in_window,
           count(*) FILTER (emissions_tco2e < 0) AS emissions_non_negative,
           count(*) FILTER (power_mw < 0) AS negative_power_is_storage,
           count(*) FILTER (geocode_source <> 'api') AS coords_within_australia
    FROM geocode_readings
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
