-- uses: archive_rows
SELECT *, row_number() OVER (ORDER BY interval_ts, facility_code, line_no)::INT AS position
FROM archive_rows
WHERE interval_ts IS NOT NULL AND facility_code IS NOT NULL
QUALIFY position <= 10
