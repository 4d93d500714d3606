-- uses: live_map_snapshot
SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, facility_code)::INT AS position,
       facility_code, facility_name, network_region, fueltech_id, value
FROM live_map_snapshot UNPIVOT INCLUDE NULLS (value FOR metric IN (power_mw, emissions_tco2e))
QUALIFY position <= 8
