-- Every raw row with its cleaned tax id and each store whose tax number equals it.
WITH r AS (
  SELECT cnpj, "localtimestamp" AS lt,
         trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS tax_id
  FROM sellout_raw
), s AS (
  SELECT CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS n, cod_pdv, estado
  FROM (SELECT trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t, cod_pdv, estado FROM store_dim)
)
SELECT r.cnpj, r.lt AS "localtimestamp", r.tax_id, s.cod_pdv, s.estado
FROM r LEFT JOIN s
  ON CASE WHEN regexp_full_match(r.tax_id, '[0-9]{1,18}') THEN CAST(r.tax_id AS BIGINT) END = s.n
