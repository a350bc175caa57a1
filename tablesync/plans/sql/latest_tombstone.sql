-- Latest deletion time per customer of the tombstone extracts.
SELECT customer_id, max(deleted_at) AS deleted_at FROM txn_archive GROUP BY customer_id
