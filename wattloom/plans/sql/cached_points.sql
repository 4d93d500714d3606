-- uses: catalogue_units
-- Every valued point in the backfill's files; facility_code is null for an unmapped unit.
WITH blocks AS (
    SELECT file_name, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]')) AS block
    FROM series_payloads
    WHERE regexp_full_match(
        file_name, 'batch_.*__(20260417_20260424|20260424_20260501|20260501_20260508|20260508_20260512)\.json'
    )
), series AS (
    SELECT file_name, block ->> 'metric' AS metric, unnest(json_extract(block, '$.results[*]')) AS result FROM blocks
), points AS (
    SELECT file_name,
           metric,
           coalesce(
               nullif(result ->> '$.columns.unit_code', ''),
               nullif(result ->> '$.columns.unit', ''),
               nullif(array_to_string(string_split(result ->> 'name', '_')[2:], '_'), '')
           ) AS unit_code,
           unnest(json_extract(result, '$.data[*]')) AS point
    FROM series
), owners AS (
    SELECT unit_code, arg_min(facility_code, entry_no) AS facility_code FROM catalogue_units GROUP BY unit_code
)
SELECT file_name, point ->> '$[0]' AS interval_ts, facility_code, unit_code, metric, point ->> '$[1]' AS value
FROM points
LEFT JOIN owners USING (unit_code)
WHERE unit_code IS NOT NULL AND (point ->> '$[1]') IS NOT NULL
