-- Hourly logical times of each sync with no successful scheduled run.
WITH span AS (SELECT sync, min(logical_date) AS lo, max(logical_date) AS hi FROM sync_runs WHERE run_type = 'scheduled' GROUP BY sync),
grid AS (SELECT sync, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS logical_date FROM span),
ok AS (SELECT DISTINCT sync, logical_date FROM sync_runs WHERE run_type = 'scheduled' AND state = 'success')
SELECT g.sync, g.logical_date, g.logical_date + INTERVAL 7 HOUR AS start_date, g.logical_date + INTERVAL 8 HOUR AS end_date,
       strftime(g.logical_date, '%Y%m%d%H') AS ymdh
FROM grid g ANTI JOIN ok USING (sync, logical_date)
