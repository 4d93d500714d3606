-- uses: final_filings, station_facility_match, facility_dimension
WITH nearest AS (
    SELECT lower(trim(station_name, ' ')) AS station_key, facility_id, fuel_id
    FROM station_facility_match
    JOIN facility_dimension USING (facility_code)
    QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY round(distance_km, 6), facility_code) = 1
)
SELECT * EXCLUDE (reporting_entity, facility_id, fuel_id),
       CASE WHEN electricity_prod_mwh > 0 THEN total_emissions_tco2e / electricity_prod_mwh END AS intensity_tco2e_mwh,
       CASE WHEN reporting_entity IS NOT NULL THEN dense_rank() OVER (ORDER BY reporting_entity NULLS LAST) END
           AS corporation_id,
       facility_id, fuel_id
FROM final_filings
LEFT JOIN nearest USING (station_key)
