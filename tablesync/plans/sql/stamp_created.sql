-- created_at of every non-delete change: earliest insert ordered at or before it.
WITH c AS (SELECT DISTINCT * FROM txn_changes),
s AS (SELECT seq, id, op, min(CASE WHEN op = 'I' THEN op_ts END) OVER (
        PARTITION BY id ORDER BY op_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS created_at FROM c)
SELECT seq, id, created_at FROM s WHERE op <> 'D'
