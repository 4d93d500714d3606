WITH filings AS (
    SELECT lower(trim(station_name, ' ')) AS station_key, fy_start, report_id,
           nullif(trim(reporting_entity, ' '), '') AS reporting_entity, primary_fuel,
           nullif(electricity_prod_mwh, 'NaN') AS electricity_prod_mwh,
           nullif(scope1_emissions_tco2e, 'NaN') AS scope1_emissions_tco2e,
           nullif(scope2_emissions_tco2e, 'NaN') AS scope2_emissions_tco2e,
           nullif(total_emissions_tco2e, 'NaN') AS total_emissions_tco2e
    FROM annual_reports
), years AS (
    SELECT max(report_id) AS report_id, count(*) AS n_filings,
           count(DISTINCT [electricity_prod_mwh, scope1_emissions_tco2e, scope2_emissions_tco2e, total_emissions_tco2e])
               > 1 AS is_restated
    FROM filings
    WHERE station_key <> '' AND fy_start IS NOT NULL
    GROUP BY station_key, fy_start
)
SELECT filings.*, n_filings, is_restated FROM filings JOIN years USING (report_id)
