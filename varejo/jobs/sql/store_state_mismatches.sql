-- Raw rows whose non-blank state differs from their store's non-blank state, per store code, state and feed state.
WITH st AS (
  SELECT CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS n, cod_pdv, estado
  FROM (SELECT trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t, cod_pdv, estado FROM store_dim)
), r AS (
  SELECT "localtimestamp" AS lt, uf,
         trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS tax_id
  FROM sellout_raw
)
SELECT st.cod_pdv AS codigo_pdv, st.estado, r.uf, count(*) AS rows, count(DISTINCT r.lt) AS batches
FROM r JOIN st ON CASE WHEN regexp_full_match(r.tax_id, '[0-9]{1,18}') THEN CAST(r.tax_id AS BIGINT) END = st.n
WHERE r.uf IS NOT NULL AND trim(r.uf, ' ') <> '' AND st.estado IS NOT NULL AND trim(st.estado, ' ') <> ''
  AND trim(upper(st.estado), ' ') <> trim(upper(r.uf), ' ')
GROUP BY st.cod_pdv, st.estado, r.uf
