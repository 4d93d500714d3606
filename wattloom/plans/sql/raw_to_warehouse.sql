-- uses: facility_sums, facility_dimension, market_regions
WITH wide AS (
    SELECT facility_id, interval_ts, facility_code, facility_name, network_region, fueltech_id, capacity_registered_mw,
           if(valid, lat, centroid_lat) AS lat, if(valid, lon, centroid_lon) AS lon, power_mw, emissions_tco2e,
           market_regions.state, if(valid, 'api', 'region_centroid') AS geocode_source
    FROM facility_sums
    JOIN (SELECT *, lat BETWEEN -44 AND -9 AND lon BETWEEN 112 AND 154.5 AS valid FROM facility_dimension)
        USING (facility_code)
    LEFT JOIN market_regions USING (network_region)
    WHERE origin = 'cached'
)
SELECT row_number() OVER (ORDER BY interval_ts, facility_code) AS obs_id, *
FROM wide
WHERE NOT EXISTS (
    FROM wide WHERE emissions_tco2e < 0 OR lat IS NULL OR (network_region IS NOT NULL AND state IS NULL)
)
