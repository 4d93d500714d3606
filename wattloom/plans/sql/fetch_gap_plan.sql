-- uses: operating_facilities
WITH batches AS (
    SELECT batch_no, list(facility_code ORDER BY facility_code) AS facility_codes
    FROM (SELECT *, (row_number() OVER (ORDER BY facility_code) - 1) // 25 AS batch_no FROM operating_facilities)
    GROUP BY batch_no
), planned AS (
    SELECT *, least(opens + INTERVAL 7 DAY, TIMESTAMP '2026-05-12') AS closes
    FROM (SELECT *, unnest(range(TIMESTAMP '2026-04-17', TIMESTAMP '2026-05-12', INTERVAL 7 DAY)) AS opens FROM batches)
), requests AS (
    SELECT printf('batch_%03d__%s_%s.json', batch_no, strftime(opens, '%Y%m%d'), strftime(closes, '%Y%m%d'))
               AS file_name,
           timezone('UTC', opens) AS window_start,
           timezone('UTC', closes) AS window_end,
           batch_no,
           facility_codes
    FROM planned
)
SELECT * FROM requests ANTI JOIN series_payloads USING (file_name)
