-- The committed log plus every pending row not already in it with the same four values.
SELECT sourcefile, targettable, semana_fim, "localtimestamp" FROM load_log
UNION ALL
SELECT p.sourcefile, p.targettable, p.semana_fim, p."localtimestamp" FROM pending_log p
WHERE NOT EXISTS (
  SELECT 1 FROM load_log l
  WHERE l.sourcefile IS NOT DISTINCT FROM p.sourcefile AND l.targettable IS NOT DISTINCT FROM p.targettable
    AND l.semana_fim IS NOT DISTINCT FROM p.semana_fim AND l."localtimestamp" IS NOT DISTINCT FROM p."localtimestamp")
