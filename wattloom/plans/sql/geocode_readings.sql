-- uses: archive_rows, market_regions
SELECT r.* EXCLUDE (valid) REPLACE (if(valid, lat, centroid_lat) AS lat, if(valid, lon, centroid_lon) AS lon),
       state,
       if(valid, 'api', 'region_centroid') AS geocode_source
FROM (SELECT *, lat BETWEEN -44 AND -9 AND lon BETWEEN 112 AND 154.5 AS valid FROM archive_rows) r
LEFT JOIN market_regions USING (network_region)
