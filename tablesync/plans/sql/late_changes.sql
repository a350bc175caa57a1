-- Changes captured after the last window holding them had closed.
WITH c AS (SELECT DISTINCT * FROM txn_changes)
SELECT seq, id, op, op_ts, captured_at,
       epoch_us(captured_at) - epoch_us(date_trunc('hour', op_ts) + INTERVAL 1 HOUR) AS delay_us
FROM c WHERE captured_at > date_trunc('hour', op_ts) + INTERVAL 1 HOUR
