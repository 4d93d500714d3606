-- uses: facility_dimension
SELECT DISTINCT
       fuel_id,
       fueltech_id AS fuel_name,
       list_contains(renewables, fueltech_id) AS is_renewable,
       CASE WHEN regexp_matches(lower(fueltech_id), '^(coal|gas|distillate)') THEN 'Fossil'
            WHEN list_contains(renewables, lower(fueltech_id)) THEN 'Renewable'
            WHEN starts_with(lower(fueltech_id), 'battery') THEN 'Storage'
            ELSE 'Other' END AS category
FROM (
    SELECT *,
           ['solar_utility', 'solar_rooftop', 'wind', 'hydro', 'pumps', 'bioenergy_biomass', 'bioenergy_biogas']
               AS renewables
    FROM facility_dimension
)
WHERE fueltech_id IS NOT NULL
