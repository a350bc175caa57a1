-- New ids above the high-water mark 100000000000000, in order of op_ts then seq.
SELECT seq, 100000000000000 + row_number() OVER (ORDER BY op_ts, seq) AS new_id
FROM (SELECT DISTINCT seq, op_ts FROM txn_changes WHERE op = 'I')
