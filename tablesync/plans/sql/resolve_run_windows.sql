-- Window bounds and staging labels of every run, with typed overrides applied.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(conf_start, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?$')
                 THEN coalesce(try_strptime(replace(conf_start, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                               try_strptime(replace(conf_start, 'T', ' '), '%Y-%m-%d %H:%M'),
                               try_strptime(conf_start, '%Y-%m-%d')) END AS s_over,
            CASE WHEN regexp_matches(conf_end, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?$')
                 THEN coalesce(try_strptime(replace(conf_end, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                               try_strptime(replace(conf_end, 'T', ' '), '%Y-%m-%d %H:%M'),
                               try_strptime(conf_end, '%Y-%m-%d')) END AS e_over
  FROM sync_runs),
r AS (
  SELECT run_id,
         CASE WHEN conf_start IS NOT NULL THEN s_over ELSE date_trunc('hour', logical_date + INTERVAL 7 HOUR) END AS start_date,
         CASE WHEN conf_end IS NOT NULL THEN e_over ELSE date_trunc('hour', logical_date + INTERVAL 8 HOUR) END AS end_date,
         CASE WHEN conf_start IS NOT NULL AND conf_start <> ''
              THEN replace(conf_start, '-', '') || '_' || replace(coalesce(conf_end, ''), '-', '')
              ELSE strftime(logical_date, '%Y%m%d') END AS ymd,
         CASE WHEN conf_start IS NOT NULL AND conf_start <> ''
              THEN replace(conf_start, '-', '') || '_' || replace(coalesce(conf_end, ''), '-', '')
              ELSE strftime(logical_date, '%Y%m%d%H') END AS ymdh
  FROM p)
SELECT run_id, CAST(start_date AS TIMESTAMP) AS start_date, CAST(end_date AS TIMESTAMP) AS end_date, ymd, ymdh,
       coalesce(start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date, false) AS valid
FROM r
