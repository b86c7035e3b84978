-- Highest key over every source, 0 when empty.
SELECT coalesce(max(chave_produto), 0) AS max_key FROM product_dim
