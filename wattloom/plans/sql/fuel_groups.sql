-- uses: listed_units
-- Every technology name that occurs, with its display group.
SELECT fueltech_id,
       CASE WHEN regexp_matches(fueltech_id, '^(battery|pumps$)') THEN 'Storage'
            WHEN word = '' THEN 'Other'
            ELSE upper(word[1]) || word[2:] END AS fuel_group
FROM (
    SELECT fueltech_id, regexp_extract(fueltech_id, '^(coal|gas|solar|wind|bioenergy|hydro$|distillate$)') AS word
    FROM (SELECT fueltech_id FROM facility_readings UNION SELECT fueltech_id FROM listed_units)
    WHERE fueltech_id IS NOT NULL
)
