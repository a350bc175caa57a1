-- Rows and ids the 2024-11-20 10:00 window's tombstones would remove, per customer.
WITH t AS (SELECT DISTINCT customer_id FROM txn_archive
           WHERE deleted_at BETWEEN TIMESTAMP '2024-11-20 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00')
SELECT t.customer_id, count(r.customer_id) AS rows_deleted, count(DISTINCT r.id) AS ids_deleted
FROM t LEFT JOIN txn_replica_hd r ON r.customer_id = t.customer_id
  AND r.created_at BETWEEN TIMESTAMP '2024-11-13 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00'
GROUP BY t.customer_id
