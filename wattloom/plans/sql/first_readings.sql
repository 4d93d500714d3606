-- uses: archive_rows
SELECT *
FROM archive_rows
WHERE facility_code IS NOT NULL AND interval_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_code, interval_ts ORDER BY line_no) = 1
