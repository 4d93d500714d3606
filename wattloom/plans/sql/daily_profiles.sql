-- uses: first_readings
SELECT facility_code, scale_mw, [mw / scale_mw FOR mw IN means] AS profile
FROM (
    SELECT facility_code, max(abs(mw)) AS scale_mw, list(mw ORDER BY hour) AS means
    FROM (
        SELECT facility_code, hour(timezone('Australia/Sydney', interval_ts)) AS hour, avg(power_mw) AS mw
        FROM first_readings
        WHERE power_mw IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY facility_code
)
WHERE len(means) = 24 AND scale_mw > 0.000001
