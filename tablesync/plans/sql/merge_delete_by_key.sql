-- Hard-delete replica rows of customers without any tombstone.
SELECT * FROM txn_replica_hd r
WHERE r.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM txn_archive a WHERE a.customer_id = r.customer_id)
