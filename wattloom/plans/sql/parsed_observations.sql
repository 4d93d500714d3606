-- uses: cached_points
-- Delivered observations and cached points, told apart by origin, with their texts parsed.
SELECT *,
       CASE WHEN regexp_full_match(interval_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_replace(interval_ts, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS instant,
       CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS amount,
       CASE WHEN lower(metric) IN ('power', 'power_mw') THEN 'power_mw'
            WHEN lower(metric) IN ('emissions', 'emissions_tco2e', 'co2_emissions') THEN 'emissions_tco2e'
       END AS measure
FROM (
    SELECT 'delivered' AS origin, * FROM unit_observations
    UNION ALL BY NAME
    SELECT 'cached' AS origin, * FROM cached_points WHERE facility_code IS NOT NULL
)
