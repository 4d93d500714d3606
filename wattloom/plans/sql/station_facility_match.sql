-- uses: placed_points
WITH pairs AS (
    SELECT s.station_id, f.facility_code AS code, 2 * 6371 * asin(list_distance(s.xyz, f.xyz) / 2) AS km
    FROM placed_points s
    JOIN placed_points f ON f.lat BETWEEN s.lat - 0.1 AND s.lat + 0.1
    WHERE f.facility_code IS NOT NULL AND km <= 2
)
SELECT station_id, station_name, count(code) AS n_candidates, first(code ORDER BY km, code) AS facility_code,
       min(km) AS distance_km
FROM placed_points
LEFT JOIN pairs USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id, station_name
