-- uses: archive_rows
SELECT *,
       row_number() OVER series = 1
           OR power_mw IS DISTINCT FROM lag(power_mw) OVER series
           OR emissions_tco2e IS DISTINCT FROM lag(emissions_tco2e) OVER series AS changed
FROM archive_rows
WHERE facility_code IS NOT NULL AND interval_ts IS NOT NULL
WINDOW series AS (PARTITION BY facility_code ORDER BY interval_ts, line_no)
