SELECT dimension, member, count(DISTINCT facility_code) AS n_facilities, count(*) AS n_rows,
       row_number() OVER (PARTITION BY dimension ORDER BY count(DISTINCT facility_code) DESC, member)::INT AS position
FROM facility_readings UNPIVOT (member FOR dimension IN (network_region, fueltech_id))
GROUP BY dimension, member
