-- uses: archive_rows
SELECT measure, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT unnest(['power_mw', 'emissions_tco2e']) AS measure)
LEFT JOIN (FROM archive_rows UNPIVOT (value FOR measure IN (power_mw, emissions_tco2e))) USING (measure)
GROUP BY measure
