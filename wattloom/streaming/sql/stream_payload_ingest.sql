-- uses: facility_sums
SELECT * EXCLUDE (origin) FROM facility_sums WHERE origin = 'cached'
