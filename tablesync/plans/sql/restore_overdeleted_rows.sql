-- The replica, and each live row it lacks that some tombstone's hourly window reached.
WITH t AS (SELECT customer_id, date_trunc('hour', deleted_at) AS s FROM txn_archive WHERE deleted_at IS NOT NULL
           UNION SELECT customer_id, deleted_at - INTERVAL 1 HOUR FROM txn_archive WHERE deleted_at = date_trunc('hour', deleted_at))
SELECT * FROM txn_replica_hd
UNION ALL
SELECT id, customer_id, last_status, pos_origin, pos_destination, created_at, updated_at FROM txn_snapshot n
WHERE NOT EXISTS (SELECT 1 FROM txn_replica_hd r WHERE r.id = n.id)
  AND EXISTS (SELECT 1 FROM t WHERE t.customer_id = n.customer_id AND n.created_at BETWEEN t.s - INTERVAL 7 DAY AND t.s + INTERVAL 1 HOUR)
