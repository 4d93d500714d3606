-- uses: hourly_energy
SELECT hour_local,
       sum(if(fuel_group = 'Coal', made, 0)) AS coal_gwh,
       sum(if(fuel_group = 'Gas', made, 0)) AS gas_gwh,
       sum(if(fuel_group = 'Distillate', made, 0)) AS distillate_gwh,
       sum(if(fuel_group = 'Bioenergy', made, 0)) AS bioenergy_gwh,
       sum(if(fuel_group = 'Hydro', made, 0)) AS hydro_gwh,
       sum(if(fuel_group = 'Wind', made, 0)) AS wind_gwh,
       sum(if(fuel_group = 'Solar', made, 0)) AS solar_gwh,
       sum(if(fuel_group = 'Storage', made, 0)) AS storage_gwh,
       sum(if(fuel_group = 'Other', made, 0)) AS other_gwh,
       sum(made) AS total_gwh,
       avg(sum(made)) OVER () AS avg_total_gw
FROM (SELECT *, greatest(gwh, 0) AS made FROM hourly_energy)
GROUP BY hour_local
