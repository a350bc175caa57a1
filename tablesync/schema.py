"""Declared schemas of the tables the syncs read and write.

Every load passes one of these schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the source table's status enum, in declaration order.
STATUSES = ("INITIATED", "PROCESSING", "DONE", "CANCELLED")

# Longest string the source's VARCHAR(255) columns accept.
MAX_TEXT = 255

TXN_COLUMNS = [
    "id",
    "customer_id",
    "last_status",
    "pos_origin",
    "pos_destination",
    "created_at",
    "updated_at",
    "deleted_at",
]
TXN_HD_COLUMNS = TXN_COLUMNS[:-1]
TOMBSTONE_COLUMNS = ["customer_id", "deleted_at"]
CHANGE_COLUMNS = [
    "seq",
    "op",
    "op_ts",
    "id",
    "customer_id",
    "last_status",
    "pos_origin",
    "pos_destination",
    "captured_at",
]

_TYPES = {
    "id": T.LongType(),
    "seq": T.LongType(),
    "op": T.StringType(),
    "customer_id": T.StringType(),
    "last_status": T.StringType(),
    "pos_origin": T.StringType(),
    "pos_destination": T.StringType(),
    "created_at": T.TimestampNTZType(),
    "updated_at": T.TimestampNTZType(),
    "deleted_at": T.TimestampNTZType(),
    "op_ts": T.TimestampNTZType(),
    "captured_at": T.TimestampNTZType(),
}


def struct(columns: list[str]) -> T.StructType:
    """A nullable flat schema for the named columns."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


TXN = struct(TXN_COLUMNS)
TXN_HD = struct(TXN_HD_COLUMNS)
TOMBSTONE = struct(TOMBSTONE_COLUMNS)
CHANGE = struct(CHANGE_COLUMNS)

SYNC_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("sync", T.StringType(), True),
        T.StructField("logical_date", T.TimestampNTZType(), True),
        T.StructField("run_type", T.StringType(), True),
        T.StructField("conf_start", T.StringType(), True),
        T.StructField("conf_end", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)

SYNC_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)

CHANGE_FILES = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

FILE_LANDINGS = T.StructType([T.StructField("file", T.StringType(), True), T.StructField("landed_at", T.TimestampNTZType(), True)])

# Table name -> declared schema, for the tables this package reads.
TABLES = {
    "txn_changes": CHANGE,
    "txn_snapshot": TXN,
    "txn_archive": TOMBSTONE,
    "txn_replica": TXN,
    "txn_replica_hd": TXN_HD,
    "change_files": CHANGE_FILES,
    "file_landings": FILE_LANDINGS,
    "sync_runs": SYNC_RUNS,
    "sync_attempts": SYNC_ATTEMPTS,
}
