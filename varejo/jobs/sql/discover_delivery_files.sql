-- Accepted delivery files (six digits, '_', the token, '.xlsx', any case) with their period.
WITH f AS (
  SELECT path, file_name, substr(file_name, 1, 6) AS period
  FROM delivery_files
  WHERE regexp_full_match(lower(file_name), '[0-9]{6}_aurora_cnpj\.xlsx')
)
SELECT path, file_name, period, count(*) OVER (PARTITION BY period) > 1 AS dup FROM f
