-- Hard-delete replica rows created no later than their customer's last tombstone.
WITH t AS (SELECT customer_id, max(deleted_at) AS tombstone_at FROM txn_archive GROUP BY customer_id HAVING max(deleted_at) IS NOT NULL)
SELECT r.id, r.customer_id, r.last_status, r.pos_origin, r.pos_destination, r.created_at, r.updated_at, t.tombstone_at
FROM txn_replica_hd r JOIN t ON r.customer_id = t.customer_id WHERE r.created_at <= t.tombstone_at
