-- uses: mart_facility_interval
SELECT network_region, interval_date, count(mw) AS n_intervals, min(mw) AS min_total_mw, avg(mw) AS avg_total_mw,
       max(mw) AS max_total_mw
FROM (SELECT network_region, interval_date, interval_ts, sum(power_mw) AS mw FROM mart_facility_interval GROUP BY ALL)
GROUP BY ALL
HAVING count(mw) > 0
