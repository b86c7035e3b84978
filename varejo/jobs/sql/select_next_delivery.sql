-- The accepted file of the month after the last committed one (no row when it is missing).
WITH f AS (
  SELECT path, file_name, substr(file_name, 1, 6) AS period
  FROM delivery_files
  WHERE regexp_full_match(lower(file_name), '[0-9]{6}_aurora_cnpj\.xlsx')
), last AS (
  SELECT max(semana_fim) AS p FROM load_log
  WHERE sourcefile = 'MERCADO_AURORA' AND regexp_full_match(semana_fim, '[0-9]{6}')
), due AS (
  SELECT coalesce(
    strftime(TRY_CAST(substr(p, 1, 4) || '-' || substr(p, 5, 2) || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y%m'),
    (SELECT min(period) FROM f)) AS period
  FROM last
)
SELECT f.path, f.file_name, f.period FROM f JOIN due ON f.period = due.period
