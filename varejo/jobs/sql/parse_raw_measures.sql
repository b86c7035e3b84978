-- Revenue and hectolitres of every raw row read as decimal-comma numbers.
WITH t AS (
  SELECT venda_valor, venda_hectolitros,
         regexp_replace(replace(venda_valor, ',', '.'), '^\s+|\s+$', '', 'g') AS v,
         regexp_replace(replace(venda_hectolitros, ',', '.'), '^\s+|\s+$', '', 'g') AS h
  FROM sellout_raw
)
SELECT venda_valor, venda_hectolitros,
  CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS revenue,
  CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(h AS DOUBLE) END AS volume
FROM t
