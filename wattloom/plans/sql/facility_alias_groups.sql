-- uses: catalogue_units
WITH RECURSIVE links AS (
    SELECT DISTINCT a.facility_code, b.facility_code AS other, a.unit_code
    FROM catalogue_units a
    JOIN catalogue_units b ON a.unit_code = b.unit_code AND a.facility_code <> b.facility_code
    WHERE a.unit_code <> ''
), reach AS (
    SELECT facility_code, facility_code AS reached FROM catalogue_units
    UNION
    SELECT reach.facility_code, other FROM reach JOIN links ON reached = links.facility_code
)
SELECT facility_code,
       min(reached) AS group_code,
       count(*) AS group_size,
       (SELECT count(DISTINCT unit_code) FROM links WHERE links.facility_code = reach.facility_code) AS n_shared_units
FROM reach
GROUP BY facility_code
