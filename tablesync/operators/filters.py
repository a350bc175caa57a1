"""Row filters and projections used by the extracts and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Bound = dt.datetime | Column | str


def _lit(value: Bound) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def in_window(cursor: str | Column, start: Bound, end: Bound, closed: str = "both") -> Column:
    """True for cursor values inside the window; NULL cursors never qualify.

    ``closed="both"`` includes both ends (a value exactly on a boundary falls
    in two consecutive windows); ``closed="left"`` gives half-open windows.
    """
    c = F.col(cursor) if isinstance(cursor, str) else cursor
    lo, hi = _lit(start), _lit(end)
    if closed == "both":
        return c.isNotNull() & (c >= lo) & (c <= hi)
    if closed == "left":
        return c.isNotNull() & (c >= lo) & (c < hi)
    raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")


def filter_window(df: DataFrame, cursor: str, start: Bound, end: Bound, closed: str = "both") -> DataFrame:
    """Keep rows whose ``cursor`` lies in the window (pushed down to the scan)."""
    return df.where(in_window(cursor, start, end, closed))


def project_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def exclude_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every column but the named ones; no rows are removed."""
    return df.drop(*columns)


def lookback_scope(
    col: str | Column, start: Bound, end: Bound, lookback: dt.timedelta | None = dt.timedelta(days=7)
) -> Column:
    """True for target rows the merge may match: ``start - lookback <= col <= end``.

    NULL values are never in scope. ``lookback=None`` puts every row in scope.
    """
    c = F.col(col) if isinstance(col, str) else col
    if lookback is None:
        return F.lit(True)
    lo = _lit(start) - F.make_dt_interval(F.lit(lookback.days), F.lit(0), F.lit(0), F.lit(lookback.seconds))
    return c.isNotNull() & (c >= lo) & (c <= _lit(end))
