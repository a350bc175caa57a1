-- Ranges built one after another: each starts at the earliest window needing repair that the last one does not cover.
WITH RECURSIVE span AS (SELECT sync, min(logical_date) AS lo, max(logical_date) AS hi FROM sync_runs WHERE run_type = 'scheduled' GROUP BY sync),
grid AS (SELECT sync, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS l FROM span),
c AS (SELECT DISTINCT ON (seq) * FROM txn_changes),
late AS (SELECT date_trunc('hour', op_ts) AS h FROM c WHERE captured_at > date_trunc('hour', op_ts) + INTERVAL 1 HOUR
         UNION SELECT op_ts - INTERVAL 1 HOUR FROM c WHERE op_ts = date_trunc('hour', op_ts) AND captured_at > op_ts),
w AS (SELECT sync, l + INTERVAL 7 HOUR AS h,
             NOT EXISTS (SELECT 1 FROM sync_runs r WHERE r.sync = g.sync AND r.logical_date = g.l AND run_type = 'scheduled' AND state = 'success') AS missing,
             l + INTERVAL 7 HOUR IN (SELECT h FROM late) AS is_late
      FROM grid g),
bad AS (SELECT * FROM w WHERE missing OR is_late),
r AS (SELECT sync, min(h) AS s FROM bad GROUP BY sync
      UNION ALL SELECT r.sync, (SELECT min(h) FROM bad WHERE bad.sync = r.sync AND bad.h > r.s + INTERVAL 23 HOUR) FROM r WHERE r.s IS NOT NULL)
SELECT r.sync, r.s AS start_date, max(b.h) + INTERVAL 1 HOUR AS end_date, count(*) FILTER (missing) AS missing_count, count(*) FILTER (is_late) AS late_count
FROM r JOIN bad b ON b.sync = r.sync AND b.h BETWEEN r.s AND r.s + INTERVAL 23 HOUR GROUP BY r.sync, r.s
