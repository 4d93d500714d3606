-- uses: parsed_observations
SELECT facility_code,
       CASE WHEN instant IS NULL THEN 'bad_time'
            WHEN instant < '2026-05-12 00:00:00Z' OR instant >= '2026-05-19 00:00:00Z' THEN 'outside_window'
            WHEN amount IS NULL THEN 'bad_value'
            WHEN facility_code IS NULL THEN 'no_facility'
            WHEN measure IS NULL THEN 'unknown_metric'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY facility_code) AS share
FROM parsed_observations
WHERE origin = 'delivered'
GROUP BY facility_code, outcome
