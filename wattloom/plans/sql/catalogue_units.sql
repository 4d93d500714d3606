-- uses: listed_units
SELECT * FROM listed_units WHERE facility_code IS NOT NULL
