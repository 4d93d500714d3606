-- uses: live_map_snapshot
SELECT metric, dimension, member, sum(greatest(value, 0)) AS total
FROM (FROM live_map_snapshot WHERE network_region IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1'))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (power_mw, emissions_tco2e))
    UNPIVOT (member FOR dimension IN (fueltech_id, network_region))
GROUP BY ALL
HAVING dimension = 'network_region' OR total <> 0
