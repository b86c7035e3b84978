-- Product keys reached by two or more distinct raw spellings.
WITH k AS (
  SELECT produto, marca, fabricante, tamanho,
         trim(upper(produto), ' ') AS prod_key, trim(upper(coalesce(marca, '')), ' ') AS brand_key,
         trim(upper(coalesce(fabricante, '')), ' ') AS maker_key,
         trim(upper(coalesce(replace(tamanho, ',', '.'), '')), ' ') AS size_key
  FROM sellout_raw
), s AS (
  SELECT prod_key, brand_key, maker_key, size_key, produto, marca, fabricante, tamanho, count(*) AS n
  FROM k WHERE prod_key IS NOT NULL GROUP BY ALL
)
SELECT prod_key, brand_key, maker_key, size_key, count(*) AS spellings, sum(n) AS rows
FROM s GROUP BY prod_key, brand_key, maker_key, size_key HAVING count(*) >= 2
