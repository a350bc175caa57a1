-- The replayed state of the table as of 2024-11-15 00:00 (changes committed by then).
WITH c AS (SELECT DISTINCT * FROM txn_changes WHERE op_ts <= TIMESTAMP '2024-11-15 00:00:00'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY op_ts DESC, seq DESC) AS rn,
         min(CASE WHEN op = 'I' THEN op_ts END) OVER (PARTITION BY id) AS first_insert,
         max(CASE WHEN op = 'U' AND last_status = 'DONE' THEN op_ts END) OVER (PARTITION BY id) AS last_done
  FROM c)
SELECT id, customer_id, last_status, pos_origin, pos_destination,
       first_insert AS created_at, op_ts AS updated_at, last_done AS deleted_at
FROM r WHERE rn = 1 AND op <> 'D'
