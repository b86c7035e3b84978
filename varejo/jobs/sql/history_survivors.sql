-- History rows the current batch does not restate (its own earlier rows excluded).
WITH cb AS (SELECT max(p."localtimestamp") AS b FROM pending_log p),
raw AS (
  SELECT r.*, r."localtimestamp" AS lt,
         trim(replace(replace(replace(r.cnpj, '-', ''), '/', ''), '.', ''), ' ') AS tax_id,
         regexp_replace(replace(r.venda_valor, ',', '.'), '^\s+|\s+$', '', 'g') AS v_txt,
         regexp_replace(replace(r.venda_hectolitros, ',', '.'), '^\s+|\s+$', '', 'g') AS h_txt,
         trim(r.ano, ' ') AS y_txt, trim(r.mes, ' ') AS m_txt
  FROM sellout_raw r WHERE r."localtimestamp" = (SELECT b FROM cb)
),
st AS (
  SELECT s.*, CASE WHEN regexp_full_match(s.t, '[0-9]{1,18}') THEN CAST(s.t AS BIGINT) END AS n
  FROM (SELECT *, trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t FROM store_dim) s
),
enriched AS (
  SELECT raw.*, st.nom_geo, st.nom_comercial AS s_nom_comercial, st.cod_operacao, st.nom_operacao, st.estado,
         st.cod_pdv, st.nom_fantasia, b.description AS b_desc
  FROM raw
  LEFT JOIN st ON CASE WHEN regexp_full_match(raw.tax_id, '[0-9]{1,18}') THEN CAST(raw.tax_id AS BIGINT) END = st.n
  LEFT JOIN brand_map b ON trim(upper(b.description), ' ') = trim(upper(raw.produto), ' ')
),
conformed AS (
  SELECT nom_geo AS geo, s_nom_comercial AS nom_comercial, cod_operacao AS codigo_cdd, nom_operacao AS cdd,
    CASE WHEN estado IS NULL OR trim(estado, ' ') = '' THEN uf ELSE estado END AS uf,
    CAST(NULL AS VARCHAR) AS sala, CAST(NULL AS VARCHAR) AS mesa, cod_pdv AS codigo_pdv, tax_id AS cnpj_pdv,
    nom_fantasia AS pdv, CAST(NULL AS VARCHAR) AS n_checkouts, CAST(NULL AS VARCHAR) AS categoria,
    CAST(NULL AS VARCHAR) AS tipoembalagem,
    trim(upper(replace(tamanho, ',', '.')), ' ') AS tamanho_embalagem,
    trim(fabricante, ' ') AS fabricante, trim(marca, ' ') AS marca,
    CAST(NULL AS VARCHAR) AS familia, CAST(NULL AS VARCHAR) AS versao,
    CASE WHEN trim(segmento, ' ') = '' THEN NULL ELSE segmento END AS segmento,
    CAST(NULL AS VARCHAR) AS pack,
    CASE WHEN trim(sku, ' ') = '' THEN NULL ELSE sku END AS sku_id,
    CASE WHEN trim(produto, ' ') = '' THEN NULL ELSE produto END AS produto,
    CASE WHEN regexp_full_match(h_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(h_txt AS DOUBLE) END AS volume_sem2,
    CASE WHEN regexp_full_match(v_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v_txt AS DOUBLE) END AS faturamento_sem2,
    CASE WHEN regexp_full_match(y_txt, '[0-9]{4}') AND regexp_full_match(m_txt, '[0-9]{1,2}')
              AND TRY_CAST(m_txt AS INTEGER) BETWEEN 1 AND 12
         THEN TRY_CAST(y_txt || '-' || lpad(m_txt, 2, '0') || '-01' AS DATE) END AS semana2_data,
    'posfeed' AS fonte,
    TRY_CAST(substr(lt, 1, 4) || '-' || substr(lt, 5, 2) || '-' || substr(lt, 7, 2) AS DATE) AS last_upd,
    CASE WHEN b_desc IS NULL THEN 'unmatched' ELSE 'matched' END AS match_unmatch,
    trim(lt, ' ') AS "localtimestamp"
  FROM enriched
),
t AS (
  SELECT DISTINCT trim(upper(r.produto), ' ') AS prod,
         trim(upper(coalesce(r.marca, '')), ' ') AS marca,
         trim(upper(coalesce(r.fabricante, '')), ' ') AS fabr,
         trim(upper(coalesce(replace(r.tamanho, ',', '.'), '')), ' ') AS tamanho
  FROM sellout_raw r WHERE r."localtimestamp" = (SELECT b FROM cb)
),
known AS (
  SELECT DISTINCT trim(upper(prod), ' ') AS k_prod, trim(upper(coalesce(fabr, '')), ' ') AS k_fabr,
         trim(upper(coalesce(marca, '')), ' ') AS k_marca, trim(upper(coalesce(tamanho, '')), ' ') AS k_size
  FROM product_dim WHERE upper(fonte) = 'POSFEED'
),
newp AS (
  SELECT CAST(NULL AS VARCHAR) AS categoria, fabr, marca, tamanho, prod,
         (SELECT coalesce(max(chave_produto), 0) FROM product_dim)
           + row_number() OVER (ORDER BY prod ASC NULLS FIRST, marca ASC NULLS FIRST, fabr ASC NULLS FIRST, tamanho ASC NULLS FIRST) AS chave_produto,
         (SELECT b FROM cb) AS last_upd_date, 'POSFEED' AS fonte
  FROM t WHERE NOT EXISTS (
    SELECT 1 FROM known k WHERE k.k_prod = t.prod AND k.k_fabr = t.fabr AND k.k_marca = t.marca AND k.k_size = t.tamanho)
),
dim AS (
  SELECT categoria, fabr, marca, tamanho, prod, chave_produto, last_upd_date, fonte FROM product_dim
  UNION ALL SELECT * FROM newp
),
dd AS (
  SELECT categoria, fabr, marca, tamanho, prod, max(chave_produto) AS chave_produto, last_upd_date, fonte
  FROM dim WHERE trim(upper(fonte), ' ') = 'POSFEED'
  GROUP BY categoria, fabr, marca, tamanho, prod, last_upd_date, fonte
),
fact AS (
  SELECT c.geo, c.nom_comercial, c.codigo_cdd, c.cdd, c.uf, c.sala, c.mesa, c.codigo_pdv, c.cnpj_pdv, c.pdv,
         c.n_checkouts, c.categoria, c.tipoembalagem, c.tamanho_embalagem, c.fabricante, c.marca, c.familia,
         c.versao, c.segmento, c.pack, c.sku_id, c.produto, c.volume_sem2, c.faturamento_sem2, c.semana2_data,
         c.fonte, c.last_upd, d.chave_produto AS product_id, 'mercado_aurora' AS subfonte, c.match_unmatch,
         c."localtimestamp"
  FROM conformed c LEFT JOIN dd d
    ON upper(d.fonte) = 'POSFEED'
   AND trim(upper(coalesce(c.produto, '')), ' ') = trim(upper(coalesce(d.prod, '')), ' ')
   AND trim(upper(coalesce(c.marca, '')), ' ') = trim(upper(coalesce(d.marca, '')), ' ')
   AND trim(upper(coalesce(c.fabricante, '')), ' ') = trim(upper(coalesce(d.fabr, '')), ' ')
   AND trim(upper(c.tamanho_embalagem), ' ') = trim(replace(d.tamanho, ',', '.'), ' ')
),
hist AS (
  SELECT h.*, h.semana2_data AS k_month, trim(h.sku_id, ' ') AS k_sku, trim(coalesce(h.cnpj_pdv, ''), ' ') AS k_store
  FROM sellout_hist h
),
fkeys AS (
  SELECT DISTINCT semana2_data AS k_month, trim(sku_id, ' ') AS k_sku, trim(coalesce(cnpj_pdv, ''), ' ') AS k_store
  FROM fact WHERE semana2_data IS NOT NULL AND sku_id IS NOT NULL
),
survivors AS (
  SELECT hist.* FROM hist
  WHERE hist."localtimestamp" IS DISTINCT FROM (SELECT b FROM cb)
    AND NOT EXISTS (SELECT 1 FROM fkeys k WHERE k.k_month = hist.k_month AND k.k_sku = hist.k_sku AND k.k_store = hist.k_store)
)
SELECT geo, nom_comercial, codigo_cdd, cdd, uf, sala, mesa, codigo_pdv, cnpj_pdv, pdv, n_checkouts, categoria, tipoembalagem, tamanho_embalagem, fabricante, marca, familia, versao, segmento, pack, sku_id, produto, volume_sem2, faturamento_sem2, semana2_data, fonte, last_upd, product_id, subfonte, match_unmatch, "localtimestamp" FROM survivors
