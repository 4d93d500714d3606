-- uses: stream_history_buffer
SELECT interval_ts,
       sum(if(word = 'coal', mw, 0)) AS coal_mw,
       sum(if(word = 'gas', mw, 0)) AS gas_mw,
       sum(if(word = 'hydro', mw, 0)) AS hydro_mw,
       sum(if(word = 'wind', mw, 0)) AS wind_mw,
       sum(if(word = 'solar', mw, 0)) AS solar_mw,
       sum(if(word = 'bioenergy', mw, 0)) AS bioenergy_mw,
       sum(if(word IN ('battery', 'pumps'), mw, 0)) AS storage_mw,
       sum(if(word = 'distillate', mw, 0)) AS distillate_mw,
       sum(if(word <> '', 0, mw)) AS other_mw
FROM (
    SELECT interval_ts, greatest(power_mw, 0) AS mw,
           regexp_extract(fueltech_id, '^(coal|gas|solar|wind|bioenergy|battery|hydro$|distillate$|pumps$)') AS word
    FROM stream_history_buffer
)
GROUP BY interval_ts
