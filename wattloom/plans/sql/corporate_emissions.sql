-- uses: final_filings
WITH years AS (
    SELECT reporting_entity, fy_start, count(*) AS n_stations, sum(electricity_prod_mwh) AS electricity_prod_mwh,
           sum(scope1_emissions_tco2e) AS scope1_emissions_tco2e, sum(scope2_emissions_tco2e) AS scope2_emissions_tco2e,
           sum(total_emissions_tco2e) AS total_emissions_tco2e
    FROM final_filings
    WHERE reporting_entity IS NOT NULL
    GROUP BY reporting_entity, fy_start
)
SELECT y.*,
       CASE WHEN y.electricity_prod_mwh > 0 THEN y.total_emissions_tco2e / y.electricity_prod_mwh END
           AS intensity_tco2e_mwh,
       y.total_emissions_tco2e / nullif(sum(y.total_emissions_tco2e) OVER (PARTITION BY y.fy_start), 0)
           AS emissions_share,
       y.total_emissions_tco2e - earlier.total_emissions_tco2e AS change_tco2e
FROM years AS y
LEFT JOIN years AS earlier ON earlier.reporting_entity = y.reporting_entity AND earlier.fy_start = y.fy_start - 1
