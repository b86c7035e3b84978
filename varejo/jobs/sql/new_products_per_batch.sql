-- Products the feed registered per batch id, with the key range.
SELECT last_upd_date, count(DISTINCT chave_produto) AS products, min(chave_produto) AS min_key, max(chave_produto) AS max_key
FROM product_dim WHERE trim(upper(fonte), ' ') = 'POSFEED' GROUP BY last_upd_date
