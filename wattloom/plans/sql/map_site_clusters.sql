-- uses: placed_points
WITH RECURSIVE placed AS (
    FROM placed_points WHERE facility_code IS NOT NULL
), links AS (
    SELECT a.facility_code, b.facility_code AS other
    FROM placed a
    JOIN placed b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE 2 * 6371 * asin(list_distance(a.xyz, b.xyz) / 2) <= 0.5
), reach AS (
    SELECT facility_code, facility_code AS reached FROM placed
    UNION
    SELECT reach.facility_code, other FROM reach JOIN links ON reached = links.facility_code
)
SELECT reach.facility_code, min(reached) AS site_code, count(*) AS site_size, avg(lat) AS site_lat,
       avg(lon) AS site_lon, sum(capacity_registered_mw) AS site_capacity_mw
FROM reach
JOIN placed ON placed.facility_code = reached
GROUP BY reach.facility_code
