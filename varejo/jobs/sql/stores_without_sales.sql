-- Store rows no raw row of the feed's last committed month refers to.
WITH c AS (
  SELECT * FROM load_log WHERE sourcefile = 'MERCADO_AURORA' AND regexp_full_match(semana_fim, '[0-9]{6}')
), b AS (
  SELECT DISTINCT "localtimestamp" AS lt FROM c WHERE semana_fim = (SELECT max(semana_fim) FROM c)
), seen AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS n
  FROM (SELECT trim(replace(replace(replace(r.cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t
        FROM sellout_raw r WHERE r."localtimestamp" IN (SELECT lt FROM b))
), s AS (
  SELECT cnpj, cod_pdv, nom_fantasia,
         CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS n
  FROM (SELECT *, trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t FROM store_dim)
)
SELECT cnpj, cod_pdv, nom_fantasia FROM s
WHERE n IS NULL OR NOT EXISTS (SELECT 1 FROM seen WHERE seen.n = s.n)
