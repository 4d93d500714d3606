-- uses: priced_readings
SELECT facility_code, count(*) AS n_readings, count(energy * price) AS n_priced,
       sum(energy) FILTER (price IS NOT NULL) AS energy_mwh, sum(energy * price) AS revenue_aud,
       avg(price) FILTER (energy IS NOT NULL) AS avg_price,
       if(energy_mwh > 0.000001, revenue_aud / energy_mwh, NULL) AS capture_price
FROM priced_readings
GROUP BY facility_code
