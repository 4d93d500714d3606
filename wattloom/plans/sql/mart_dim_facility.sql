-- uses: fuel_type_dimension
SELECT facility_id, facility_code, facility_name, state, network_region, fueltech_id, category AS fuel_category,
       is_renewable, capacity_registered_mw, lat, lon
FROM facility_dimension
LEFT JOIN fuel_type_dimension USING (fuel_id)
WHERE state IS NOT NULL
