-- Distinct product attributes of the current batch; only the size is normalised.
SELECT DISTINCT r.produto, r.marca, r.fabricante, r.segmento,
       trim(upper(coalesce(replace(r.tamanho, ',', '.'), '')), ' ') AS tamanho
FROM sellout_raw r
WHERE r."localtimestamp" = (SELECT max(p."localtimestamp") FROM pending_log p)
