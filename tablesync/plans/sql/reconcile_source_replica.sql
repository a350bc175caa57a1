-- Each source row against its replica rows: missing, stale, ahead, match or differs.
WITH r AS (SELECT *, max(updated_at) OVER (PARTITION BY id) AS max_u, count(*) OVER (PARTITION BY id) AS n
           FROM txn_replica WHERE id IS NOT NULL),
top AS (SELECT * FROM r WHERE updated_at IS NOT DISTINCT FROM max_u)
SELECT s.id, coalesce(max(top.n), 0) AS replica_rows,
  CASE WHEN max(top.n) IS NULL THEN 'missing'
       WHEN s.updated_at IS NOT NULL AND max(top.max_u) IS NOT NULL AND max(top.max_u) < s.updated_at THEN 'stale'
       WHEN s.updated_at IS NOT NULL AND max(top.max_u) IS NOT NULL AND max(top.max_u) > s.updated_at THEN 'ahead'
       WHEN bool_or(top.customer_id IS NOT DISTINCT FROM s.customer_id AND top.last_status IS NOT DISTINCT FROM s.last_status
            AND top.pos_origin IS NOT DISTINCT FROM s.pos_origin AND top.pos_destination IS NOT DISTINCT FROM s.pos_destination
            AND top.created_at IS NOT DISTINCT FROM s.created_at AND top.updated_at IS NOT DISTINCT FROM s.updated_at
            AND top.deleted_at IS NOT DISTINCT FROM s.deleted_at) THEN 'match'
       ELSE 'differs' END AS state
FROM txn_snapshot s LEFT JOIN top ON top.id = s.id GROUP BY s.id, s.updated_at
