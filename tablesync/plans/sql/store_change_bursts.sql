-- A burst begins at each change more than ten minutes after the store's last one.
WITH c AS (SELECT DISTINCT ON (seq) seq, id, pos_origin AS store, op_ts FROM txn_changes WHERE pos_origin IS NOT NULL),
g AS (SELECT *, coalesce(op_ts - lag(op_ts) OVER w > INTERVAL 10 MINUTE, true)::int AS fresh FROM c WINDOW w AS (PARTITION BY store ORDER BY op_ts, seq)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY store ORDER BY op_ts, seq) AS burst FROM g)
SELECT store, min(op_ts) AS started_at, max(op_ts) AS ended_at, count(*) AS changes, count(DISTINCT id) AS ids FROM n GROUP BY store, burst
