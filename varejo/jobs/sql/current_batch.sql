-- The newest batch id in the pending log.
SELECT max(p."localtimestamp") AS batch_id FROM pending_log p
