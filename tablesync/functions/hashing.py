"""Hashes of whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of the named columns. Spark's hash skips NULLs, so their places are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
