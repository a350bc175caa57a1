-- Changes and distinct ids per closed hourly window and operation.
WITH c AS (SELECT DISTINCT seq, op, op_ts, id FROM txn_changes),
w AS (SELECT *, date_trunc('hour', op_ts) AS start_date FROM c
      UNION ALL SELECT *, date_trunc('hour', op_ts) - INTERVAL 1 HOUR FROM c WHERE op_ts = date_trunc('hour', op_ts))
SELECT start_date, op, count(*) AS changes, count(DISTINCT id) AS ids FROM w GROUP BY start_date, op
