-- uses: mart_fuel_mix_daily
WITH added AS (
    SELECT timezone('UTC', interval_ts)::DATE AS day, d.fueltech_id AS fuel, count(*) AS n
    FROM first_readings
    JOIN mart_dim_facility d USING (facility_code)
    WHERE line_no >= (SELECT min(line_no) FROM facility_readings WHERE interval_ts >= '2026-04-06 00:00:00Z')
    GROUP BY ALL
)
SELECT mix.*, coalesce(n, 0) AS n_added
FROM mart_fuel_mix_daily mix
LEFT JOIN added ON day = interval_date AND fuel IS NOT DISTINCT FROM fueltech_id
