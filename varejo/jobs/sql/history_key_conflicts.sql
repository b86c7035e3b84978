-- History keys held by two or more rows.
SELECT semana2_data, trim(sku_id, ' ') AS sku_id, trim(coalesce(cnpj_pdv, ''), ' ') AS cnpj_pdv,
       count(*) AS rows, count(DISTINCT "localtimestamp") AS batches
FROM sellout_hist WHERE semana2_data IS NOT NULL AND sku_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
