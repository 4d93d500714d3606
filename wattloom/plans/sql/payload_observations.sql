-- uses: parsed_observations
SELECT file_name, interval_ts, facility_code, unit_code, metric, amount AS value
FROM parsed_observations
WHERE origin = 'cached'
