-- uses: hourly_energy
SELECT fuel_group, min(gwh) AS min_gwh, avg(gwh) AS avg_gwh, max(gwh) AS max_gwh,
       min(hour_local) FILTER (peak - gwh <= 1e-9) AS peak_hour_local
FROM (SELECT *, max(gwh) OVER (PARTITION BY fuel_group) AS peak FROM hourly_energy)
GROUP BY fuel_group
