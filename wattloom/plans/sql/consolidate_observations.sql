-- uses: facility_sums, facility_dimension
SELECT interval_ts, facility_code, facility_name, network_region, fueltech_id, capacity_registered_mw, lat, lon,
       power_mw, emissions_tco2e
FROM facility_sums
LEFT JOIN facility_dimension USING (facility_code)
WHERE origin = 'delivered'
