-- Raw rows repeated verbatim (all 19 columns, NULLs equal), with their copies.
SELECT "localtimestamp", cnpj, sku, produto, count(*) AS copies
FROM sellout_raw
GROUP BY cod_loja, loja, bandeira, uf, cnpj, ano, mes, sku, produto, marca, fabricante, segmento, tamanho,
         loja_critica, venda_valor, venda_unid, venda_hectolitros, tickets, "localtimestamp"
HAVING count(*) >= 2
