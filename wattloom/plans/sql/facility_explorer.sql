-- uses: facility_kpis
SELECT facility_code, facility_name, network_region, fuel_group, capacity_registered_mw, n_obs, energy_mwh,
       2 + greatest(s, coalesce(nullif(0.3 * max(s) OVER (), 0), 1)) AS marker_size,
       coalesce(format('{:,} MWh', round(energy_mwh)::BIGINT), '—') AS energy_label,
       count(*) OVER () AS n_facilities,
       count(*) FILTER (n_obs > 0) OVER () AS n_generating,
       sum(capacity_registered_mw) OVER () AS total_capacity_mw
FROM (SELECT *, sqrt(abs(capacity_registered_mw)) AS s FROM facility_kpis)
WHERE facility_name ILIKE '%farm%' AND network_region IN ('NSW1', 'QLD1', 'VIC1') AND fuel_group IN ('Wind', 'Solar')
