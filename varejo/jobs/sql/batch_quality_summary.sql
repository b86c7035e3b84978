-- Per raw batch: rows, blank SKUs, unreadable revenue, bad months, missing and duplicate stores, known descriptions.
WITH st AS (
  SELECT n, count(*) AS stores FROM (
    SELECT CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS n
    FROM (SELECT trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t FROM store_dim))
  WHERE n IS NOT NULL GROUP BY n
), known AS (
  SELECT DISTINCT trim(upper(description), ' ') AS d FROM brand_map WHERE description IS NOT NULL
), r AS (
  SELECT r."localtimestamp" AS lt, r.sku, r.venda_valor,
         regexp_replace(replace(r.venda_valor, ',', '.'), '^\s+|\s+$', '', 'g') AS v,
         trim(r.ano, ' ') AS y, trim(r.mes, ' ') AS m,
         trim(replace(replace(replace(r.cnpj, '-', ''), '/', ''), '.', ''), ' ') AS tax_id,
         trim(upper(r.produto), ' ') AS descr
  FROM sellout_raw r
), f AS (
  SELECT r.*, coalesce(st.stores, 0) AS stores, known.d IS NOT NULL AS known_desc
  FROM r
  LEFT JOIN st ON CASE WHEN regexp_full_match(r.tax_id, '[0-9]{1,18}') THEN CAST(r.tax_id AS BIGINT) END = st.n
  LEFT JOIN known ON known.d = r.descr
)
SELECT lt AS "localtimestamp", count(*) AS rows,
  count(*) FILTER (WHERE sku IS NULL OR trim(sku, ' ') = '') AS blank_sku,
  count(*) FILTER (WHERE venda_valor IS NOT NULL AND trim(venda_valor, ' ') <> ''
                   AND NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_revenue,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(m, '[0-9]{1,2}')
                   AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12, false)) AS bad_month,
  count(*) FILTER (WHERE stores = 0) AS no_store,
  count(*) FILTER (WHERE stores >= 2) AS multi_store,
  count(*) FILTER (WHERE known_desc) AS known_description
FROM f GROUP BY lt
