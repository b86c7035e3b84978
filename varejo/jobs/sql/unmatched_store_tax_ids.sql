-- Raw tax ids whose number is NULL or matches no store, with rows and batches.
WITH st AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS n
  FROM (SELECT trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t FROM store_dim)
), r AS (
  SELECT r."localtimestamp" AS lt, trim(replace(replace(replace(r.cnpj, '-', ''), '/', ''), '.', ''), ' ') AS tax_id
  FROM sellout_raw r
)
SELECT tax_id, count(*) AS rows, count(DISTINCT lt) AS batches
FROM r
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.n = CASE WHEN regexp_full_match(r.tax_id, '[0-9]{1,18}') THEN CAST(r.tax_id AS BIGINT) END)
GROUP BY tax_id
