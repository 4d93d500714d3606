SELECT station_id, s.station_name, state, lat, lon, report_id, coalesce(primary_fuel, 'Unknown') AS primary_fuel, grid,
       reporting_year, if(isnan(electricity_prod_mwh), NULL, electricity_prod_mwh) AS production_mwh,
       if(isnan(total_emissions_tco2e), NULL, total_emissions_tco2e) AS emissions_tco2e,
       if(production_mwh > 0, emissions_tco2e / production_mwh, NULL) AS intensity_tco2e_mwh
FROM power_stations s
LEFT JOIN annual_reports r ON nullif(lower(trim(s.station_name, ' ')), '') = lower(trim(r.station_name, ' '))
WHERE NOT isnan(lat) AND NOT isnan(lon)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fy_start DESC NULLS LAST, report_id DESC) = 1
