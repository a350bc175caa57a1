-- Replica rows created from 2024-11-01 00:00 to 2024-11-07 23:59:59.999999.
SELECT * FROM txn_replica
WHERE created_at BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-07 23:59:59.999999'
