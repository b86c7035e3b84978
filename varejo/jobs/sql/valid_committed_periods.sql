-- Committed rows of the feed with a six-digit period.
SELECT l.* FROM load_log l
WHERE l.sourcefile = 'MERCADO_AURORA' AND regexp_full_match(l.semana_fim, '[0-9]{6}')
