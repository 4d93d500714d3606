-- uses: facility_dimension
-- Facilities and stations in the country, each as a point on the unit sphere.
SELECT *, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS xyz
FROM (FROM facility_dimension UNION ALL BY NAME FROM power_stations)
WHERE lat BETWEEN -44 AND -9 AND lon BETWEEN 112 AND 154.5
