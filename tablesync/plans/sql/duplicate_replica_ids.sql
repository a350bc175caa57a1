-- Ids held by more than one replica row, with their version spread.
SELECT id, count(*) AS row_count,
       count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM txn_replica WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
