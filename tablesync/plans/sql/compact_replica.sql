-- Compaction keeps the replica's rows as they are.
SELECT * FROM txn_replica
