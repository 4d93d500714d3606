-- uses: archive_rows
WITH raised AS (
    SELECT measure, greatest(value, 0) AS x FROM archive_rows UNPIVOT (value FOR measure IN (power_mw, emissions_tco2e))
), ends AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM raised
    GROUP BY measure
), bins AS (
    SELECT measure, bin_no::INT AS bin_no, lo + (bin_no - 1) * width AS bin_start,
           if(bin_no = 60, hi, lo + bin_no * width) AS bin_end
    FROM (SELECT *, (hi - lo) / 60 AS width, unnest(range(1, 61)) AS bin_no FROM ends)
)
SELECT bins.*, count(x) AS n_values
FROM bins
LEFT JOIN raised ON raised.measure = bins.measure AND x >= bin_start AND x < if(bin_no = 60, 'inf'::DOUBLE, bin_end)
GROUP BY ALL
