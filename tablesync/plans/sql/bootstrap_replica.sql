-- A first full load holds exactly the operational table's rows.
SELECT * FROM txn_snapshot
