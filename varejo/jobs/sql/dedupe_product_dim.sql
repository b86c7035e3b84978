-- The feed's dimension rows, one per identical row but for the key; highest key kept.
SELECT categoria, fabr, marca, tamanho, prod, max(chave_produto) AS chave_produto, last_upd_date, fonte
FROM product_dim
WHERE trim(upper(fonte), ' ') = 'POSFEED'
GROUP BY categoria, fabr, marca, tamanho, prod, last_upd_date, fonte
