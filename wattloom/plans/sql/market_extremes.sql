-- uses: market_rows
SELECT network_region, measure, count(*) AS n_values, avg(value) AS avg_value,
       min(value) AS min_value, first(interval_ts ORDER BY value, interval_ts) AS min_ts,
       max(value) AS max_value, first(interval_ts ORDER BY value DESC, interval_ts) AS max_ts,
       strftime(timezone('UTC', max_ts), '%a %d %b, %H:%M') AS max_label
FROM market_rows UNPIVOT (value FOR measure IN (price, demand))
GROUP BY network_region, measure
