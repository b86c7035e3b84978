-- Each batch id in the raw table or a log, with raw rows, log state and period.
WITH ids AS (
  SELECT "localtimestamp" AS lt FROM sellout_raw UNION SELECT "localtimestamp" FROM pending_log
  UNION SELECT "localtimestamp" FROM load_log
), logs AS (
  SELECT "localtimestamp" AS lt, semana_fim FROM pending_log UNION ALL SELECT "localtimestamp", semana_fim FROM load_log
)
SELECT ids.lt AS "localtimestamp",
  (SELECT count(*) FROM sellout_raw r WHERE r."localtimestamp" = ids.lt) AS raw_rows,
  EXISTS (SELECT 1 FROM pending_log p WHERE p."localtimestamp" = ids.lt) AS pending,
  EXISTS (SELECT 1 FROM load_log l WHERE l."localtimestamp" = ids.lt) AS committed,
  (SELECT max(semana_fim) FROM logs WHERE logs.lt = ids.lt) AS period
FROM ids WHERE ids.lt IS NOT NULL
