-- What the soft-delete sync of the 2024-11-20 10:00 window does to the replica.
WITH b AS (SELECT id, updated_at FROM txn_snapshot
           WHERE updated_at BETWEEN TIMESTAMP '2024-11-20 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00'),
t AS (SELECT id, updated_at, created_at BETWEEN TIMESTAMP '2024-11-13 10:00:00' AND TIMESTAMP '2024-11-20 11:00:00' AS in_scope
      FROM txn_replica WHERE id IS NOT NULL),
k AS (SELECT b.id,
             sum(CASE WHEN t.in_scope AND b.updated_at > t.updated_at THEN 1 ELSE 0 END) AS upd,
             sum(CASE WHEN t.in_scope AND NOT coalesce(b.updated_at > t.updated_at, false) THEN 1 ELSE 0 END) AS kept,
             count(t.id) AS any_row, sum(CASE WHEN t.in_scope THEN 1 ELSE 0 END) AS in_rows
      FROM b LEFT JOIN t ON t.id = b.id GROUP BY b.id)
SELECT count(*) AS batch_rows, coalesce(sum(upd), 0) AS updated_rows, coalesce(sum(kept), 0) AS kept_rows,
       sum(CASE WHEN any_row = 0 THEN 1 ELSE 0 END) AS inserted_new,
       sum(CASE WHEN any_row > 0 AND coalesce(in_rows, 0) = 0 THEN 1 ELSE 0 END) AS inserted_duplicates
FROM k
