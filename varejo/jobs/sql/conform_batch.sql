-- The current batch cleaned, typed and enriched into the 29 conformed columns.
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
)
SELECT * FROM conformed
