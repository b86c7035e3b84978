-- Each distinct raw tax id as digits text and as a number.
WITH c AS (SELECT DISTINCT cnpj FROM sellout_raw),
t AS (SELECT cnpj, trim(replace(replace(replace(cnpj, '-', ''), '/', ''), '.', ''), ' ') AS tax_id FROM c)
SELECT cnpj, tax_id, CASE WHEN regexp_full_match(tax_id, '[0-9]{1,18}') THEN CAST(tax_id AS BIGINT) END AS tax_number FROM t
