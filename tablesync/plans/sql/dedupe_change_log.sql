-- The change log with each seq once (rows sharing a seq are identical copies).
SELECT DISTINCT * FROM txn_changes
