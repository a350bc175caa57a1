-- The replica, with the time of the last change as marker where that change is a delete and there is no marker.
WITH l AS (SELECT id, arg_max(op, (op_ts, seq)) AS op, max(op_ts) AS t FROM txn_changes GROUP BY id)
SELECT r.id, customer_id, last_status, pos_origin, pos_destination, created_at, updated_at, coalesce(deleted_at, CASE WHEN l.op = 'D' THEN l.t END) AS deleted_at
FROM txn_replica r LEFT JOIN l ON r.id = l.id
