WITH blocks AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]')) AS block FROM market_payloads
), series AS (
    SELECT block ->> 'metric' AS block_metric, unnest(json_extract(block, '$.results[*]')) AS result FROM blocks
), described AS MATERIALIZED (
    SELECT coalesce(nullif(result ->> 'metric', ''), block_metric) AS metric,
           coalesce(
               nullif(result ->> '$.columns.network_region', ''), nullif(result ->> '$.columns.region', ''), 'NEM'
           ) AS network_region,
           json_extract(result, '$.data[*]') AS points
    FROM series
), texts AS (
    SELECT metric, network_region, point ->> '$[0]' AS moment, point ->> '$[1]' AS value
    FROM (SELECT metric, network_region, unnest(points) AS point FROM described)
)
SELECT try_cast(regexp_replace(moment, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS interval_ts,
       network_region,
       avg(try_cast(value AS DOUBLE)) FILTER (metric = 'price') AS price,
       avg(try_cast(value AS DOUBLE)) FILTER (metric = 'demand') AS demand
FROM texts
WHERE metric IN ('price', 'demand')
  AND regexp_full_match(moment, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
  AND regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND interval_ts IS NOT NULL AND isfinite(try_cast(value AS DOUBLE))
GROUP BY ALL
