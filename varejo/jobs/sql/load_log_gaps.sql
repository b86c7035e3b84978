-- Every month from each feed's first to last committed month, with commits (0 for a gap) and batches.
WITH v AS (
  SELECT sourcefile, semana_fim, "localtimestamp" AS lt FROM load_log
  WHERE regexp_full_match(semana_fim, '[0-9]{6}') AND CAST(substr(semana_fim, 5, 2) AS INTEGER) BETWEEN 1 AND 12
), span AS (
  SELECT sourcefile, min(CAST(substr(semana_fim, 1, 4) || '-' || substr(semana_fim, 5, 2) || '-01' AS DATE)) AS f,
         max(CAST(substr(semana_fim, 1, 4) || '-' || substr(semana_fim, 5, 2) || '-01' AS DATE)) AS l
  FROM v GROUP BY sourcefile
), months AS (
  SELECT sourcefile, strftime(CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE), '%Y%m') AS period FROM span
)
SELECT m.sourcefile, m.period, count(v.semana_fim) AS commits, count(DISTINCT v.lt) AS batches
FROM months m LEFT JOIN v ON v.sourcefile = m.sourcefile AND v.semana_fim = m.period
GROUP BY m.sourcefile, m.period
