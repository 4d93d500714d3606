-- uses: archive_rows, fuel_groups
WITH means AS (
    SELECT hour(timezone('Australia/Sydney', interval_ts))::INT AS local_hour, fueltech_id,
           replace(fuel_group, 'Distillate', 'Other') AS fuel_group, avg(power_mw) AS mw
    FROM archive_rows
    JOIN fuel_groups USING (fueltech_id)
    WHERE interval_ts IS NOT NULL AND power_mw IS NOT NULL
    GROUP BY ALL
)
SELECT local_hour, fuel_group, coalesce(sum(mw), 0) AS power_mw
FROM (SELECT DISTINCT local_hour, unnest((SELECT list(DISTINCT fuel_group) FROM means)) AS fuel_group FROM means)
LEFT JOIN means USING (local_hour, fuel_group)
GROUP BY ALL
