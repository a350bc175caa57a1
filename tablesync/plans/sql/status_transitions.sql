-- Status pairs of consecutive changes, counted at each update with a predecessor.
WITH c AS (SELECT DISTINCT * FROM txn_changes),
p AS (SELECT op, last_status, lag(last_status) OVER w AS from_status, lag(seq) OVER w AS prev_seq
      FROM c WINDOW w AS (PARTITION BY id ORDER BY op_ts, seq))
SELECT from_status, last_status AS to_status, count(*) AS transitions
FROM p WHERE op = 'U' AND prev_seq IS NOT NULL GROUP BY from_status, last_status
