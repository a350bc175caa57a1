-- Rows, distinct ids and marked rows per customer and status.
SELECT customer_id, last_status, count(*) AS row_count, count(DISTINCT id) AS id_count, count(deleted_at) AS marked_count
FROM txn_replica GROUP BY 1, 2
