-- Revenue, hectolitres, rows and distinct SKUs per month and store in history.
SELECT semana2_data, cnpj_pdv, sum(faturamento_sem2) AS revenue, sum(volume_sem2) AS volume,
       count(*) AS rows, count(DISTINCT sku_id) AS skus
FROM sellout_hist GROUP BY semana2_data, cnpj_pdv
