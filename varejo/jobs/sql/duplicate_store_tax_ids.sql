-- Store tax numbers held by two or more store rows.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS tax_number, cod_pdv
  FROM (SELECT trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS t, cod_pdv FROM store_dim)
)
SELECT tax_number, count(*) AS rows, count(DISTINCT cod_pdv) AS pdv_codes
FROM s WHERE tax_number IS NOT NULL GROUP BY tax_number HAVING count(*) >= 2
