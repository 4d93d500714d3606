-- uses: parsed_observations
SELECT *,
       CASE origin WHEN 'delivered' THEN instant >= '2026-05-12 00:00:00Z' AND instant < '2026-05-19 00:00:00Z'
                   ELSE instant >= '2026-04-17 00:00:00Z' AND instant < '2026-05-12 00:00:00Z' END AS in_window
FROM parsed_observations
WHERE instant IS NOT NULL AND amount IS NOT NULL AND measure IS NOT NULL
