-- uses: catalogue_units
SELECT DISTINCT facility_code FROM catalogue_units WHERE status_id IS NULL OR lower(status_id) IN ('operating', '')
