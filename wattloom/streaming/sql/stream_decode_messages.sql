WITH objects AS (
    SELECT arrival_no, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM live_messages
), judged AS (
    SELECT arrival_no,
           CASE WHEN body IS NULL THEN 'decode_error'
                WHEN json_type(body, '$.facility_code') = 'VARCHAR' AND (body ->> 'facility_code') <> '' THEN 'accepted'
                ELSE 'no_facility' END AS status,
           if(status = 'accepted', body, NULL) AS message
    FROM objects
), texts AS (
    SELECT arrival_no, status, unnest(from_json(message, '{
        "event_time": "TEXT", "facility_code": "TEXT", "network_id": "TEXT", "facility_name": "TEXT",
        "network_region": "TEXT", "fueltech_id": "TEXT", "capacity_registered_mw": "TEXT", "lat": "TEXT",
        "lon": "TEXT", "power_mw": "TEXT", "emissions_tco2e": "TEXT", "published_at": "TEXT"
    }'))
    FROM judged
), typed AS (
    SELECT arrival_no, status, facility_code, network_id, facility_name, network_region, fueltech_id,
           try_cast(regexp_replace(regexp_extract(
               COLUMNS(['event_time', 'published_at']),
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'
           ), '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ),
           nullif(nullif(try_cast(regexp_extract(
               COLUMNS(['capacity_registered_mw', 'lat', 'lon', 'power_mw', 'emissions_tco2e']),
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
           ) AS DOUBLE), 'inf'), '-inf')
    FROM texts
)
SELECT arrival_no, status, event_time, * EXCLUDE (arrival_no, status, event_time, published_at), published_at FROM typed
