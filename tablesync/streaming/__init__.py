"""Structured Streaming forms of the syncs."""

from tablesync.streaming.change_log import stream_change_log_hard_delete, stream_change_log_upsert
from tablesync.streaming.deliveries import stream_file_deliveries
from tablesync.streaming.files import replay_landed_files, stream_files_hard_delete, stream_files_soft_delete

__all__ = [
    "stream_change_log_upsert",
    "stream_change_log_hard_delete",
    "stream_files_soft_delete",
    "stream_files_hard_delete",
    "replay_landed_files",
    "stream_file_deliveries",
]
