-- uses: first_arrivals, warehouse_load
WITH pairs AS (
    SELECT facility_code, timezone('UTC', interval_ts)::DATE AS interval_date, arrival_no, obs_id,
           abs(live.power_mw - loaded.power_mw) AS power_gap,
           abs(live.emissions_tco2e - loaded.emissions_tco2e) AS emissions_gap,
           coalesce(power_gap <= 1e-6, coalesce(live.power_mw, loaded.power_mw) IS NULL)
               AND coalesce(emissions_gap <= 1e-6, coalesce(live.emissions_tco2e, loaded.emissions_tco2e) IS NULL)
               AS agrees
    FROM (SELECT *, event_time AS interval_ts FROM first_arrivals) AS live
    FULL JOIN (FROM warehouse_load JOIN facility_dimension USING (facility_id)) AS loaded
        USING (facility_code, interval_ts)
)
SELECT facility_code, interval_date,
       count(obs_id) FILTER (arrival_no IS NOT NULL AND agrees) AS n_agree,
       count(obs_id) FILTER (arrival_no IS NOT NULL AND NOT agrees) AS n_differ,
       count(*) - count(obs_id) AS n_live_only, count(*) - count(arrival_no) AS n_stored_only,
       max(power_gap) AS max_power_gap_mw, max(emissions_gap) AS max_emissions_gap_tco2e
FROM pairs
GROUP BY ALL
