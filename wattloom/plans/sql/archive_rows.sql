SELECT * REPLACE (
    if(isnan(capacity_registered_mw), NULL, capacity_registered_mw) AS capacity_registered_mw,
    if(isnan(lat), NULL, lat) AS lat,
    if(isnan(lon), NULL, lon) AS lon,
    if(isnan(power_mw), NULL, power_mw) AS power_mw,
    if(isnan(emissions_tco2e), NULL, emissions_tco2e) AS emissions_tco2e
)
FROM facility_readings
