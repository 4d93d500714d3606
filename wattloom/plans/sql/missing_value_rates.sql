-- uses: archive_rows
SELECT column_name, n_rows, n_rows - present AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (line_no))) FROM archive_rows)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE present
)
