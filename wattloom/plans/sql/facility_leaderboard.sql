-- uses: market_readings
WITH facilities AS (
    SELECT facility_code, first(facility_name ORDER BY line_no) AS facility_name,
           first(fueltech_id ORDER BY line_no) AS fueltech_id,
           sum(energy) AS energy_mwh, sum(emissions_tco2e) AS emissions_tco2e
    FROM market_readings
    GROUP BY facility_code
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, facility_code)::INT AS position
    FROM facilities UNPIVOT (value FOR metric IN (energy_mwh, emissions_tco2e))
)
SELECT metric, position, facility_code, facility_name, fueltech_id, value,
       100 * sum(value) FILTER (position <= 5 AND value > 0) OVER board / nullif(sum(value) OVER board, 0)
           AS top_five_pct
FROM ranked
WINDOW board AS (PARTITION BY metric)
QUALIFY position <= 15 AND value > 0
