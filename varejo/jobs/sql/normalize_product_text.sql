-- Each distinct raw product spelling with its match keys.
SELECT produto, marca, fabricante, tamanho,
       trim(upper(produto), ' ') AS prod_key,
       trim(upper(coalesce(marca, '')), ' ') AS brand_key,
       trim(upper(coalesce(fabricante, '')), ' ') AS maker_key,
       trim(upper(coalesce(replace(tamanho, ',', '.'), '')), ' ') AS size_key
FROM (SELECT DISTINCT produto, marca, fabricante, tamanho FROM sellout_raw)
