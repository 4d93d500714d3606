-- uses: unit_power, first_listings
SELECT units.*,
       generated_mwh / nullif(sum(generated_mwh) OVER (PARTITION BY units.facility_code), 0) AS facility_share,
       capacity_registered_mw AS capacity_mw,
       CASE WHEN capacity_registered_mw > 0 THEN peak_mw / capacity_registered_mw END AS peak_load
FROM (
    SELECT facility_code, unit_code, count(*) AS n_intervals, max(mw) AS peak_mw,
           sum(greatest(mw, 0)) / 12 AS generated_mwh
    FROM unit_power
    GROUP BY ALL
) units
LEFT JOIN first_listings USING (unit_code)
