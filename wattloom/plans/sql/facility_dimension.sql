-- uses: catalogue_units
WITH dominant AS (
    SELECT facility_code, fueltech_id
    FROM catalogue_units
    WHERE fueltech_id IS NOT NULL
    GROUP BY facility_code, fueltech_id
    QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY count(*) DESC, fueltech_id) = 1
), rolled_up AS (
    SELECT facility_code,
           any_value(facility_name ORDER BY entry_no) AS facility_name,
           any_value(network_region ORDER BY entry_no) AS network_region,
           any_value(lat ORDER BY entry_no) AS lat,
           any_value(lon ORDER BY entry_no) AS lon,
           coalesce(sum(capacity_registered_mw), 0) AS capacity_registered_mw
    FROM catalogue_units
    GROUP BY facility_code
)
SELECT row_number() OVER (ORDER BY facility_code) AS facility_id,
       facility_code,
       facility_name,
       CASE WHEN network_region IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') THEN rtrim(network_region, '1') END AS state,
       network_region,
       true AS grid_connected,
       lat,
       lon,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS geom,
       fuel_id,
       fueltech_id,
       capacity_registered_mw
FROM rolled_up
LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY fueltech_id)::INT AS fuel_id FROM dominant) USING (facility_code)
