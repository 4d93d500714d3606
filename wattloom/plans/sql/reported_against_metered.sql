-- uses: station_census, station_facility_match, first_readings
WITH metered AS (
    SELECT facility_code, count(*) AS n_readings, sum(emissions_tco2e) / sum(power_mw / 12) AS metered_intensity
    FROM first_readings
    WHERE power_mw > 0 AND emissions_tco2e >= 0
    GROUP BY facility_code
)
SELECT station_id, census.station_name, facility_code, reporting_year, n_readings,
       intensity_tco2e_mwh AS reported_intensity, metered_intensity,
       metered_intensity - intensity_tco2e_mwh AS intensity_gap
FROM station_census AS census
JOIN station_facility_match USING (station_id)
JOIN metered USING (facility_code)
WHERE intensity_tco2e_mwh IS NOT NULL
