-- Per sync and day: hourly windows, successes, failed scheduled runs and manual runs.
WITH span AS (SELECT sync, min(logical_date) AS lo, max(logical_date) AS hi FROM sync_runs WHERE run_type = 'scheduled' GROUP BY sync),
grid AS (SELECT sync, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS logical_date FROM span),
ok AS (SELECT DISTINCT sync, logical_date, 1 AS ok FROM sync_runs WHERE run_type = 'scheduled' AND state = 'success'),
d AS (SELECT g.sync, CAST(g.logical_date + INTERVAL 7 HOUR AS DATE) AS day, count(*) AS hours, count(ok.ok) AS succeeded
      FROM grid g LEFT JOIN ok USING (sync, logical_date) GROUP BY 1, 2),
f AS (SELECT sync, CAST(logical_date + INTERVAL 7 HOUR AS DATE) AS day, count(*) AS n FROM sync_runs
      WHERE run_type = 'scheduled' AND state = 'failed' GROUP BY 1, 2),
m AS (SELECT sync, CAST(logical_date + INTERVAL 7 HOUR AS DATE) AS day, count(*) AS n FROM sync_runs WHERE run_type = 'manual' GROUP BY 1, 2)
SELECT d.sync, d.day, d.hours, d.succeeded, coalesce(f.n, 0) AS failed_runs, coalesce(m.n, 0) AS manual_runs
FROM d LEFT JOIN f USING (sync, day) LEFT JOIN m USING (sync, day)
