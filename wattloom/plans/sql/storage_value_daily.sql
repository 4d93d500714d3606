-- uses: priced_readings
SELECT facility_code, clock::DATE AS local_date,
       coalesce(-sum(energy) FILTER (energy < 0), 0) AS charged_mwh,
       coalesce(sum(energy) FILTER (energy > 0), 0) AS discharged_mwh,
       coalesce(-sum(energy * price) FILTER (energy < 0), 0) AS charge_cost_aud,
       coalesce(sum(energy * price) FILTER (energy > 0), 0) AS discharge_revenue_aud,
       discharge_revenue_aud - charge_cost_aud AS margin_aud,
       count(*) - count(price) AS n_unpriced
FROM priced_readings
WHERE power_mw IS NOT NULL AND (starts_with(fueltech_id, 'battery') OR fueltech_id = 'pumps')
GROUP BY facility_code, local_date
