-- updated_at of every non-delete change: its own commit time.
SELECT DISTINCT seq, id, op_ts AS updated_at FROM txn_changes WHERE op <> 'D'
