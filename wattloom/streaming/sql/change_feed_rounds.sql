-- uses: compared_readings
SELECT interval_ts, row_number() OVER so_far AS round_no, count(*) FILTER (changed) AS n_published,
       count(*) FILTER (NOT changed) AS n_skipped, sum(count(*) FILTER (changed)) OVER so_far::BIGINT AS total_published
FROM compared_readings
GROUP BY interval_ts
WINDOW so_far AS (ORDER BY interval_ts)
