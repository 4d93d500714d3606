SELECT entry_no,
       unit_no::INT AS unit_no,
       coalesce(nullif(code, ''), nullif(facility_code, '')) AS facility_code,
       name AS facility_name,
       coalesce(nullif(network_id, ''), 'NEM') AS network_id,
       network_region,
       [x FOR x IN [location.lat, location.latitude] IF x <> 0 AND NOT isnan(x)][1] AS lat,
       [x FOR x IN [location.lng, location.longitude, location.lon] IF x <> 0 AND NOT isnan(x)][1] AS lon,
       unit.code AS unit_code,
       unit.fueltech_id AS fueltech_id,
       unit.status_id AS status_id,
       if(isnan(unit.capacity_registered), NULL, unit.capacity_registered) AS capacity_registered_mw,
       unit.dispatch_type AS dispatch_type,
       if(isnan(unit.emissions_factor_co2), NULL, unit.emissions_factor_co2) AS emissions_factor_co2
FROM (
    SELECT *, unnest(units) AS unit, generate_subscripts(units, 1) AS unit_no FROM facility_catalogue
    UNION ALL
    SELECT *, NULL, 0 FROM facility_catalogue WHERE coalesce(len(units), 0) = 0
)
