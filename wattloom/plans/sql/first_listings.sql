-- uses: listed_units
SELECT * FROM listed_units QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY entry_no, unit_no) = 1
