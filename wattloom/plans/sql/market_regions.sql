SELECT network_region, state, lat::DOUBLE AS centroid_lat, lon::DOUBLE AS centroid_lon
FROM (
    VALUES ('NSW1', 'NSW', -32.16, 147.02), ('QLD1', 'QLD', -22.58, 144.43), ('VIC1', 'VIC', -36.85, 144.28),
           ('SA1', 'SA', -34.29, 135.71), ('TAS1', 'TAS', -42.02, 146.60)
) AS regions (network_region, state, lat, lon)
