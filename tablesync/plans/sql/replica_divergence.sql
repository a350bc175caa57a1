-- The two replicas compared id by id on their seven shared columns.
WITH a AS (SELECT *, count(*) OVER (PARTITION BY id) AS n, max(updated_at) OVER (PARTITION BY id) AS mu FROM txn_replica WHERE id IS NOT NULL),
b AS (SELECT *, count(*) OVER (PARTITION BY id) AS n, max(updated_at) OVER (PARTITION BY id) AS mu FROM txn_replica_hd WHERE id IS NOT NULL),
an AS (SELECT id, max(n) AS n FROM a GROUP BY id), bn AS (SELECT id, max(n) AS n FROM b GROUP BY id),
same AS (SELECT DISTINCT a.id FROM a JOIN b ON a.id = b.id
         WHERE a.updated_at IS NOT DISTINCT FROM a.mu AND b.updated_at IS NOT DISTINCT FROM b.mu
           AND a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.last_status IS NOT DISTINCT FROM b.last_status
           AND a.pos_origin IS NOT DISTINCT FROM b.pos_origin AND a.pos_destination IS NOT DISTINCT FROM b.pos_destination
           AND a.created_at IS NOT DISTINCT FROM b.created_at AND a.updated_at IS NOT DISTINCT FROM b.updated_at)
SELECT coalesce(an.id, bn.id) AS id, coalesce(an.n, 0) AS soft_rows, coalesce(bn.n, 0) AS hard_rows,
  CASE WHEN bn.id IS NULL THEN 'soft_only' WHEN an.id IS NULL THEN 'hard_only'
       WHEN coalesce(an.id, bn.id) IN (SELECT id FROM same) THEN 'same' ELSE 'differs' END AS state
FROM an FULL JOIN bn ON an.id = bn.id
