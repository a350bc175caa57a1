-- The ten customers with the most changes; ties by customer id.
WITH n AS (SELECT customer_id, count(*) AS changes FROM (SELECT DISTINCT * FROM txn_changes) GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customer_id) AS INTEGER) AS rank, customer_id, changes
FROM n ORDER BY changes DESC, customer_id LIMIT 10
