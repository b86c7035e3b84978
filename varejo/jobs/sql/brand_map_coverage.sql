-- Per batch, the share of raw rows whose description the brand map knows.
WITH known AS (SELECT DISTINCT trim(upper(description), ' ') AS d FROM brand_map WHERE description IS NOT NULL),
f AS (SELECT r."localtimestamp" AS lt, k.d IS NOT NULL AS m FROM sellout_raw r LEFT JOIN known k ON k.d = trim(upper(r.produto), ' '))
SELECT lt AS "localtimestamp", count(*) AS rows, count(*) FILTER (WHERE m) AS matched,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS share
FROM f GROUP BY lt
