-- Rows, distinct ids and marked rows per creation day and status.
SELECT CAST(created_at AS DATE) AS created_date, last_status, count(*) AS row_count,
       count(DISTINCT id) AS id_count, count(deleted_at) AS marked_count
FROM txn_replica GROUP BY 1, 2
