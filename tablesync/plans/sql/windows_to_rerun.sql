-- Windows with changes captured after the window closed.
WITH c AS (SELECT DISTINCT seq, op_ts, id, captured_at FROM txn_changes),
w AS (SELECT *, date_trunc('hour', op_ts) AS start_date FROM c
      UNION ALL SELECT *, date_trunc('hour', op_ts) - INTERVAL 1 HOUR FROM c WHERE op_ts = date_trunc('hour', op_ts))
SELECT start_date, count(*) AS late_changes, count(DISTINCT id) AS late_ids
FROM w WHERE captured_at > start_date + INTERVAL 1 HOUR GROUP BY start_date
