-- uses: usable_observations, first_listings
WITH pairs AS (
    SELECT unit_code,
           avg(amount) FILTER (measure = 'power_mw') / 12 AS x,
           avg(amount) FILTER (measure = 'emissions_tco2e') AS y
    FROM usable_observations
    WHERE origin = 'delivered' AND unit_code IS NOT NULL
    GROUP BY unit_code, instant
    HAVING x > 0.000001 AND y IS NOT NULL
), fitted AS (
    SELECT *, sum(x * y) OVER unit / sum(x * x) OVER unit AS slope FROM pairs WINDOW unit AS (PARTITION BY unit_code)
)
SELECT unit_code, count(*) AS n_pairs, min(slope) AS fitted_factor, sqrt(avg((y - slope * x) ^ 2)) AS rmse_tco2e,
       min(emissions_factor_co2) AS catalogue_factor
FROM fitted
LEFT JOIN first_listings USING (unit_code)
GROUP BY unit_code
HAVING count(*) >= 12
