-- Revenue, hectolitres and distinct stores per month, manufacturer and brand (case and outer spaces ignored).
SELECT semana2_data, trim(upper(coalesce(fabricante, '')), ' ') AS maker, trim(upper(coalesce(marca, '')), ' ') AS brand,
       sum(faturamento_sem2) AS revenue, sum(volume_sem2) AS volume, count(DISTINCT cnpj_pdv) AS stores
FROM sellout_hist GROUP BY 1, 2, 3
