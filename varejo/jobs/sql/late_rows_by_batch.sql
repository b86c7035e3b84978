-- Rows each batch carries for months other than its own logged month.
WITH own AS (
  SELECT lt, max(semana_fim) AS period FROM (
    SELECT "localtimestamp" AS lt, semana_fim FROM pending_log UNION ALL SELECT "localtimestamp", semana_fim FROM load_log)
  WHERE semana_fim IS NOT NULL GROUP BY lt
), r AS (
  SELECT "localtimestamp" AS lt, trim(ano, ' ') AS y, trim(mes, ' ') AS m FROM sellout_raw
), rm AS (
  SELECT lt, strftime(CASE WHEN regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(m, '[0-9]{1,2}')
              AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12
         THEN TRY_CAST(y || '-' || lpad(m, 2, '0') || '-01' AS DATE) END, '%Y%m') AS row_month
  FROM r
)
SELECT rm.lt AS "localtimestamp", own.period, rm.row_month, count(*) AS rows
FROM rm JOIN own ON own.lt = rm.lt
WHERE rm.row_month IS NOT NULL AND own.period <> rm.row_month
GROUP BY rm.lt, own.period, rm.row_month
