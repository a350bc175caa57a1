-- Newest row per id (updated_at, then created_at, NULL lowest) unless marked deleted.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
           FROM txn_replica WHERE id IS NOT NULL)
SELECT id, customer_id, last_status, pos_origin, pos_destination, created_at, updated_at FROM r
WHERE rn = 1 AND deleted_at IS NULL
