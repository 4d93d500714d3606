-- uses: first_readings, market_regions, fuel_groups
SELECT r.*,
       coalesce(fuel_group, 'Other') AS fuel_group,
       power_mw / 12 AS energy,
       timezone('Australia/Sydney', interval_ts) AS clock
FROM first_readings r
JOIN market_regions USING (network_region)
LEFT JOIN fuel_groups USING (fueltech_id)
