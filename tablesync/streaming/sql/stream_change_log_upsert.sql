-- The soft-delete replica after merging, on id alone, each id's newest change-log version with full-history audit columns.
WITH c AS (SELECT DISTINCT * FROM txn_changes),
h AS (SELECT id, min(CASE WHEN op = 'I' THEN op_ts END) AS created_at,
             max(CASE WHEN op = 'U' AND last_status = 'DONE' THEN op_ts END) AS deleted_at
      FROM c WHERE op <> 'D' GROUP BY id),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY op_ts DESC, seq DESC) AS rn FROM c WHERE op <> 'D'),
v AS (SELECT n.id, n.customer_id, n.last_status, n.pos_origin, n.pos_destination, h.created_at, n.op_ts AS updated_at, h.deleted_at
      FROM n JOIN h USING (id) WHERE rn = 1),
u AS (SELECT r.*, v.id AS v_id, v.customer_id AS v_customer_id, v.last_status AS v_last_status, v.pos_origin AS v_pos_origin,
             v.pos_destination AS v_pos_destination, v.created_at AS v_created_at, v.updated_at AS v_updated_at,
             v.deleted_at AS v_deleted_at, coalesce(v.updated_at > r.updated_at, false) AS newer
      FROM txn_replica r LEFT JOIN v ON r.id = v.id)
SELECT CASE WHEN newer THEN v_id ELSE id END AS id, CASE WHEN newer THEN v_customer_id ELSE customer_id END AS customer_id,
       CASE WHEN newer THEN v_last_status ELSE last_status END AS last_status,
       CASE WHEN newer THEN v_pos_origin ELSE pos_origin END AS pos_origin,
       CASE WHEN newer THEN v_pos_destination ELSE pos_destination END AS pos_destination,
       CASE WHEN newer THEN v_created_at ELSE created_at END AS created_at,
       CASE WHEN newer THEN v_updated_at ELSE updated_at END AS updated_at,
       CASE WHEN newer THEN v_deleted_at ELSE deleted_at END AS deleted_at
FROM u
UNION ALL
SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM txn_replica r WHERE r.id = v.id)
