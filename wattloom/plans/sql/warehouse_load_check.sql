-- uses: warehouse_load, fuel_type_dimension
SELECT category, count(*) AS n_facts, count(DISTINCT facility_id) AS facilities,
       round(sum(power_mw) / 12, 1) AS approx_energy_mwh, round(sum(emissions_tco2e), 1) AS total_emissions_tco2e
FROM warehouse_load
JOIN facility_dimension USING (facility_id)
JOIN fuel_type_dimension USING (fuel_id)
GROUP BY category
