-- Raw rows of the newest pending batch.
SELECT r.* FROM sellout_raw r
WHERE r."localtimestamp" = (SELECT max(p."localtimestamp") FROM pending_log p)
