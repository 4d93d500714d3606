-- uses: stream_latest_by_facility, facility_dimension
SELECT * FROM (
    SELECT facility_code, event_time, m.facility_name, m.network_region, m.fueltech_id, m.capacity_registered_mw,
           if(lost, d.lat, m.lat) AS lat, if(lost, d.lon, m.lon) AS lon, lost AS from_catalogue,
           power_mw, emissions_tco2e, 1 + coalesce(abs(power_mw), 0) AS marker_size
    FROM (SELECT *, lat IS NULL OR lon IS NULL AS lost FROM stream_latest_by_facility) m
    LEFT JOIN facility_dimension d USING (facility_code)
)
WHERE lat IS NOT NULL AND lon IS NOT NULL
