-- uses: archive_rows
SELECT coalesce(fueltech_id, 'all') AS scope, count(*) AS n_rows, count(power_mw + emissions_tco2e) AS n_pairs,
       if(isnan(corr(power_mw, emissions_tco2e)), NULL, corr(power_mw, emissions_tco2e)) AS pearson_r
FROM archive_rows
WHERE regexp_matches(fueltech_id, '^(coal|gas|distillate)')
GROUP BY ROLLUP (fueltech_id)
