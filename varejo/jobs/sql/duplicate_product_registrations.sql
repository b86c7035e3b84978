-- Products (case and outer spaces ignored) registered under several keys for the feed.
SELECT trim(upper(coalesce(prod, '')), ' ') AS prod, trim(upper(coalesce(marca, '')), ' ') AS marca,
       trim(upper(coalesce(fabr, '')), ' ') AS fabr, trim(upper(replace(tamanho, ',', '.')), ' ') AS tamanho,
       count(DISTINCT chave_produto) AS keys, min(chave_produto) AS min_key, max(chave_produto) AS max_key
FROM product_dim WHERE trim(upper(fonte), ' ') = 'POSFEED'
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT chave_produto) >= 2
