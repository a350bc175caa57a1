-- One row per id and updated_at: the operational table's, else the replica's with the greatest values; closed by the next version.
WITH a AS (SELECT *, 1 AS source FROM txn_snapshot UNION ALL SELECT *, 0 FROM txn_replica WHERE id IS NOT NULL),
v AS (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY source DESC, created_at DESC NULLS LAST, deleted_at DESC NULLS LAST, customer_id DESC NULLS LAST,
        last_status DESC NULLS LAST, pos_origin DESC NULLS LAST, pos_destination DESC NULLS LAST) AS n FROM a)
SELECT id, customer_id, last_status, pos_origin, pos_destination, created_at, updated_at, deleted_at,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS valid_to
FROM v WHERE n = 1
