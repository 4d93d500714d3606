-- uses: market_readings
WITH sums AS (
    SELECT count(*) AS n_rows, count(DISTINCT facility_code) AS n_generating,
           count(DISTINCT network_region) AS n_regions, nullif(sum(energy), 0) AS mwh, sum(emissions_tco2e) AS tco2e,
           sum(energy) FILTER (regexp_matches(fueltech_id, '^(hydro$|wind|solar|bioenergy)')) AS renewable,
           sum(energy) FILTER (regexp_matches(fueltech_id, '^(distillate$|coal|gas)')) AS fossil,
           min(interval_ts) AS first_ts, max(interval_ts) AS last_ts
    FROM market_readings
)
SELECT n_rows, n_generating, n_regions, coalesce(mwh, 0) / 1e6 AS energy_twh, coalesce(tco2e, 0) / 1e6 AS emissions_mt,
       coalesce(tco2e / mwh, 0) AS intensity, coalesce(renewable / mwh, 0) AS renewable_share,
       coalesce(fossil / mwh, 0) AS fossil_share, first_ts, last_ts,
       if(n_rows > 0, greatest(round_even((epoch(last_ts) - epoch(first_ts)) / 86400, 0), 1), NULL)::INT AS window_days,
       if(window_days <= 8, 'One week', window_days || ' days') AS span_label
FROM sums
