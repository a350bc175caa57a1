-- Every change with each closed hourly window holding it and the window's labels.
WITH c AS (SELECT DISTINCT seq, op_ts FROM txn_changes),
w AS (SELECT seq, date_trunc('hour', op_ts) AS start_date FROM c
      UNION ALL SELECT seq, date_trunc('hour', op_ts) - INTERVAL 1 HOUR FROM c WHERE op_ts = date_trunc('hour', op_ts))
SELECT seq, start_date, start_date + INTERVAL 1 HOUR AS end_date,
       strftime(start_date - INTERVAL 7 HOUR, '%Y%m%d') AS ymd, strftime(start_date - INTERVAL 7 HOUR, '%Y%m%d%H') AS ymdh
FROM w
