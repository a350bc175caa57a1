-- The replica after upserting the whole operational table on id alone.
WITH s AS (SELECT * FROM txn_snapshot)
SELECT CASE WHEN s.updated_at > r.updated_at THEN s.id ELSE r.id END AS id,
       CASE WHEN s.updated_at > r.updated_at THEN s.customer_id ELSE r.customer_id END AS customer_id,
       CASE WHEN s.updated_at > r.updated_at THEN s.last_status ELSE r.last_status END AS last_status,
       CASE WHEN s.updated_at > r.updated_at THEN s.pos_origin ELSE r.pos_origin END AS pos_origin,
       CASE WHEN s.updated_at > r.updated_at THEN s.pos_destination ELSE r.pos_destination END AS pos_destination,
       CASE WHEN s.updated_at > r.updated_at THEN s.created_at ELSE r.created_at END AS created_at,
       CASE WHEN s.updated_at > r.updated_at THEN s.updated_at ELSE r.updated_at END AS updated_at,
       CASE WHEN s.updated_at > r.updated_at THEN s.deleted_at ELSE r.deleted_at END AS deleted_at
FROM txn_replica r LEFT JOIN s ON r.id = s.id
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM txn_replica r WHERE r.id = s.id)
