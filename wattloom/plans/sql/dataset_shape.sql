SELECT count(*) AS n_rows, min(interval_ts) AS first_ts, max(interval_ts) AS last_ts,
       count(DISTINCT interval_ts) AS n_intervals, count(DISTINCT facility_code) AS n_facilities,
       count(DISTINCT network_region) AS n_regions, count(DISTINCT fueltech_id) AS n_fueltechs
FROM facility_readings
