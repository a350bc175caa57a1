-- Per creation day: transactions, those reaching DONE by an update, and the mean seconds to it.
WITH c AS (SELECT DISTINCT * FROM txn_changes),
cr AS (SELECT id, min(op_ts) AS created FROM c WHERE op = 'I' GROUP BY id),
dn AS (SELECT cr.id, cr.created,
              min(CASE WHEN c.op = 'U' AND c.last_status = 'DONE' AND c.op_ts >= cr.created THEN c.op_ts END) AS done
       FROM cr LEFT JOIN c ON c.id = cr.id GROUP BY cr.id, cr.created)
SELECT CAST(created AS DATE) AS created_date, count(*) AS transactions, count(done) AS done_count,
       avg((epoch_us(done) - epoch_us(created)) / 1e6) AS avg_seconds_to_done
FROM dn GROUP BY 1
