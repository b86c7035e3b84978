-- Each distinct raw (year, month) as the first of the month; malformed gives NULL.
WITH d AS (SELECT DISTINCT ano, mes FROM sellout_raw),
t AS (SELECT ano, mes, trim(ano, ' ') AS y, trim(mes, ' ') AS m FROM d)
SELECT ano, mes,
  CASE WHEN regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(m, '[0-9]{1,2}') AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12
       THEN TRY_CAST(y || '-' || lpad(m, 2, '0') || '-01' AS DATE) END AS month_start
FROM t
