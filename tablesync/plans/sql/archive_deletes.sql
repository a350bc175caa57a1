-- The archive after the delete trigger: one tombstone per customer at its last deletion.
WITH d AS (SELECT customer_id, max(op_ts) AS deleted_at FROM (SELECT DISTINCT * FROM txn_changes) WHERE op = 'D' GROUP BY customer_id)
SELECT a.customer_id, a.deleted_at FROM txn_archive a WHERE a.customer_id NOT IN (SELECT customer_id FROM d)
UNION ALL SELECT customer_id, deleted_at FROM d
