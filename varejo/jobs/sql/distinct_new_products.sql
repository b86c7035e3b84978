-- Batch products without a key, one row per spelling, in dimension shape.
WITH cand AS (
  SELECT DISTINCT r.produto, r.marca, r.fabricante, r.segmento,
         trim(upper(coalesce(replace(r.tamanho, ',', '.'), '')), ' ') AS tamanho
  FROM sellout_raw r
  WHERE r."localtimestamp" = (SELECT max(p."localtimestamp") FROM pending_log p)
), dd AS (
  SELECT categoria, fabr, marca, tamanho, prod, max(chave_produto) AS chave_produto, last_upd_date, fonte
  FROM product_dim WHERE trim(upper(fonte), ' ') = 'POSFEED'
  GROUP BY categoria, fabr, marca, tamanho, prod, last_upd_date, fonte
), m AS (
  SELECT c.*, d.chave_produto
  FROM cand c LEFT JOIN dd d
    ON trim(upper(c.produto), ' ') = trim(upper(d.prod), ' ')
   AND trim(upper(coalesce(c.fabricante, '')), ' ') = trim(upper(coalesce(d.fabr, '')), ' ')
   AND trim(upper(coalesce(c.marca, '')), ' ') = trim(upper(coalesce(d.marca, '')), ' ')
   AND trim(upper(coalesce(c.tamanho, '')), ' ') = trim(upper(coalesce(d.tamanho, '')), ' ')
   AND upper(d.fonte) = 'POSFEED'
)
SELECT DISTINCT CAST(NULL AS VARCHAR) AS categoria, fabricante AS fabr, marca, tamanho, produto AS prod, 'POSFEED' AS fonte
FROM m WHERE chave_produto IS NULL
