-- Each change judged by looking up all changes of its id that arrived before it.
WITH c AS (SELECT DISTINCT ON (seq) * FROM txn_changes),
b AS (SELECT c.seq, c.id, c.op, count(*) FILTER (p.op = 'I') AS inserts, arg_max(p.op, (p.captured_at, p.seq)) FILTER (p.op <> 'U') AS last_op
      FROM c LEFT JOIN c p ON p.id = c.id AND (p.captured_at, p.seq) < (c.captured_at, c.seq) GROUP BY ALL)
SELECT seq, id, op, CASE WHEN op = 'I' THEN 'inserted_again' WHEN inserts = 0 THEN 'before_insert' ELSE 'after_delete' END AS fault
FROM b WHERE CASE WHEN op = 'I' THEN last_op IS NOT NULL ELSE inserts = 0 OR last_op = 'D' END
