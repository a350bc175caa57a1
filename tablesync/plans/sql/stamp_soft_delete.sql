-- deleted_at of every non-delete change: latest update to exactly DONE at or before it.
WITH c AS (SELECT DISTINCT * FROM txn_changes),
s AS (SELECT seq, id, op, max(CASE WHEN op = 'U' AND last_status = 'DONE' THEN op_ts END) OVER (
        PARTITION BY id ORDER BY op_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS deleted_at FROM c)
SELECT seq, id, deleted_at FROM s WHERE op <> 'D'
