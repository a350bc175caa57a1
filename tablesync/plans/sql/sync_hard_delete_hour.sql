-- The hard-delete replica after the window [2024-11-20 10:00, 11:00]: upsert seven columns, then delete in scope by customer.
WITH b AS (SELECT id, customer_id, last_status, pos_origin, pos_destination, created_at, updated_at FROM txn_snapshot
           WHERE updated_at BETWEEN TIMESTAMP '2024-11-20 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00'),
k AS (SELECT DISTINCT customer_id FROM txn_archive
      WHERE deleted_at BETWEEN TIMESTAMP '2024-11-20 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00'),
t AS (SELECT *, id IS NOT NULL AND created_at BETWEEN TIMESTAMP '2024-11-13 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00' AS in_scope
      FROM txn_replica_hd),
u AS (SELECT t.*, b.id AS b_id, b.customer_id AS b_customer_id, b.last_status AS b_last_status, b.pos_origin AS b_pos_origin,
             b.pos_destination AS b_pos_destination, b.created_at AS b_created_at, b.updated_at AS b_updated_at,
             coalesce(b.updated_at > t.updated_at, false) AS newer
      FROM t LEFT JOIN b ON t.id = b.id AND t.in_scope),
m AS (
  SELECT CASE WHEN newer THEN b_id ELSE id END AS id, CASE WHEN newer THEN b_customer_id ELSE customer_id END AS customer_id,
         CASE WHEN newer THEN b_last_status ELSE last_status END AS last_status,
         CASE WHEN newer THEN b_pos_origin ELSE pos_origin END AS pos_origin,
         CASE WHEN newer THEN b_pos_destination ELSE pos_destination END AS pos_destination,
         CASE WHEN newer THEN b_created_at ELSE created_at END AS created_at,
         CASE WHEN newer THEN b_updated_at ELSE updated_at END AS updated_at
  FROM u
  UNION ALL
  SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.in_scope AND t.id = b.id))
SELECT * FROM m
WHERE NOT (created_at BETWEEN TIMESTAMP '2024-11-13 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00'
           AND customer_id IN (SELECT customer_id FROM k))
   OR created_at IS NULL OR customer_id IS NULL
