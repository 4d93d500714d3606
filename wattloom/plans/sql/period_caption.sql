-- uses: grid_headline_kpis
SELECT span_label,
       if(last_day(opens) = last_day(closes), strftime(opens, '%d–'), strftime(opens, '%d %b %Y – '))
           || strftime(closes, '%d %b %Y') AS dates_label,
       strftime(opens, '%A at %H:%M') AS first_label,
       strftime(closes, '%A at %H:%M') AS last_label,
       format('{:,} readings', n_rows) AS size_label
FROM (
    SELECT *, timezone('Australia/Sydney', first_ts) AS opens, timezone('Australia/Sydney', last_ts) AS closes
    FROM grid_headline_kpis
)
