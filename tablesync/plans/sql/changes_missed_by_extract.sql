-- Every attempt against every change of its window, with the latest change of the id that the table knew when the attempt began.
WITH c AS (SELECT DISTINCT ON (seq) * FROM txn_changes),
bounds AS (SELECT run_id,
    CASE WHEN conf_start IS NULL THEN date_trunc('hour', logical_date + INTERVAL 7 HOUR)
         WHEN regexp_full_match(conf_start, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?') THEN try_cast(replace(conf_start, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN conf_end IS NULL THEN date_trunc('hour', logical_date + INTERVAL 8 HOUR)
         WHEN regexp_full_match(conf_end, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?') THEN try_cast(replace(conf_end, 'T', ' ') AS TIMESTAMP) END AS e
  FROM sync_runs),
pairs AS (SELECT a.attempt_id, a.started_at, c.* FROM sync_attempts a JOIN bounds b ON a.run_id = b.run_id AND b.s <= b.e
  JOIN c ON c.op <> 'D' AND c.op_ts BETWEEN b.s AND b.e AND c.op_ts <= a.started_at),
known AS (SELECT p.attempt_id, p.seq, arg_max(k.seq, (k.op_ts, k.seq)) AS last_seq, arg_max(k.op, (k.op_ts, k.seq)) AS last_op
  FROM pairs p JOIN c k ON k.id = p.id AND k.captured_at <= p.started_at GROUP BY ALL)
SELECT p.attempt_id, p.seq, p.id,
       CASE WHEN p.captured_at > p.started_at THEN 'late' WHEN k.last_op = 'D' THEN 'deleted' ELSE 'overwritten' END AS reason
FROM pairs p LEFT JOIN known k USING (attempt_id, seq)
WHERE k.last_seq IS DISTINCT FROM p.seq
