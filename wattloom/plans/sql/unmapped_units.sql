-- uses: cached_points
SELECT unit_code,
       count(*) AS n_points,
       count(DISTINCT file_name) AS n_files,
       min(file_name) AS first_file,
       row_number() OVER (ORDER BY unit_code) <= 5 AS is_example
FROM cached_points
WHERE facility_code IS NULL
GROUP BY unit_code
