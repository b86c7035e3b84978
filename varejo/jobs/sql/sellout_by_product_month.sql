-- Revenue, hectolitres, rows and distinct stores per month and product key in history.
SELECT semana2_data, product_id, sum(faturamento_sem2) AS revenue, sum(volume_sem2) AS volume,
       count(*) AS rows, count(DISTINCT cnpj_pdv) AS stores
FROM sellout_hist GROUP BY semana2_data, product_id
