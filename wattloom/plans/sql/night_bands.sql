-- uses: market_readings
WITH series AS (
    SELECT facility_code, min(clock) AS opens, max(clock) AS closes FROM market_readings GROUP BY facility_code
), nights AS (
    SELECT facility_code, day::DATE AS night_date, day + INTERVAL 19 HOUR AS dusk, day + INTERVAL 1830 MINUTE AS dawn,
           greatest(dusk, opens) AS band_start, least(dawn, closes) AS band_end
    FROM (SELECT *, unnest(generate_series((opens::DATE - 1)::TIMESTAMP, closes, INTERVAL 1 DAY)) AS day FROM series)
)
SELECT n.facility_code, night_date, band_start, band_end, count(clock) AS n_readings,
       coalesce(sum(energy), 0) AS energy_mwh
FROM nights n
LEFT JOIN market_readings r ON r.facility_code = n.facility_code AND clock >= dusk AND clock < dawn
WHERE band_end > band_start
GROUP BY ALL
