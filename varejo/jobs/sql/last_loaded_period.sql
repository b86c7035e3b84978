-- Per feed, the greatest six-digit committed period and the calendar month after it.
WITH last AS (
  SELECT l.sourcefile, max(l.semana_fim) AS last_period
  FROM load_log l WHERE regexp_full_match(l.semana_fim, '[0-9]{6}')
  GROUP BY l.sourcefile
)
SELECT sourcefile, last_period,
       strftime(TRY_CAST(substr(last_period, 1, 4) || '-' || substr(last_period, 5, 2) || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y%m') AS next_period
FROM last
