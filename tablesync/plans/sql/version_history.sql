-- Row versions with validity intervals: next change time and whether it is a delete.
WITH c AS (SELECT DISTINCT * FROM txn_changes),
n AS (
  SELECT *, lead(op_ts) OVER w AS valid_to, lead(op) OVER w AS next_op
  FROM c WINDOW w AS (PARTITION BY id ORDER BY op_ts, seq))
SELECT id, seq, customer_id, last_status, pos_origin, pos_destination,
       op_ts AS valid_from, valid_to, coalesce(next_op = 'D', false) AS closed_by_delete
FROM n WHERE op <> 'D'
