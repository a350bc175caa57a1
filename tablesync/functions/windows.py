"""Hourly sync windows, their labels and manual overrides, as column expressions.

A scheduled run with logical time ``L`` reads the closed window
``[floor_hour(L + 7h), floor_hour(L + 8h)]``; its staging labels ``ymd`` and
``ymdh`` are formatted from the unshifted ``L``. Both window ends are included,
so a row exactly on the hour belongs to two consecutive windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shift between the scheduler's logical time and the source's wall clock.
DEFAULT_OFFSET_HOURS = 7


def hours(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} HOURS")


def floor_hour(col: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour, keeping the NTZ type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def window_starts(col: Column | str) -> Column:
    """Array of the starts of every closed hourly window holding ``col``.

    A value inside an hour has one window; a value exactly on the hour also
    belongs to the window that ends there.
    """
    c = F.col(col) if isinstance(col, str) else col
    h = floor_hour(c)
    return F.when(c.isNull(), F.array().cast("array<timestamp_ntz>")).when(
        c == h, F.array(h - hours(1), h)
    ).otherwise(F.array(h))


def label_ymd(start: Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """``yyyyMMdd`` of the logical time of the window starting at ``start``."""
    return F.date_format(start - hours(offset_hours), "yyyyMMdd")


def label_ymdh(start: Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """``yyyyMMddHH`` of the logical time of the window starting at ``start``."""
    return F.date_format(start - hours(offset_hours), "yyyyMMddHH")


# Accepted override texts: a date, or a date and a time separated by a space or
# 'T', with optional seconds.
_OVERRIDE_RE = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?$"


def parse_override(text: Column) -> Column:
    """Parse a manual window bound typed by an operator; NULL when unusable."""
    norm = F.regexp_replace(text, "T", " ")
    parsed = F.coalesce(
        F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm")),
        F.try_to_timestamp(norm, F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")
    return F.when(text.rlike(_OVERRIDE_RE), parsed)


def parse_bound(text: str) -> dt.datetime:
    """Parse one typed window bound on the driver, rejecting unusable text.

    Accepts ``yyyy-MM-dd`` (midnight) or a date and ``HH:mm[:ss[.ffffff]]``
    separated by a space or ``T``.
    """
    if text is None or not str(text).strip():
        raise ValueError("a window bound is empty")
    s = str(text).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
    raise ValueError(f"cannot parse window bound {text!r}")


def range_label(start_text: str, end_text: str | None) -> str:
    """Staging label of a manual run: both bound texts without dashes, joined by '_'."""
    return f"{start_text.replace('-', '')}_{(end_text or '').replace('-', '')}"


def storage_safe(label: str) -> str:
    """A label usable in a table or folder name (spaces and colons replaced)."""
    return "".join(ch if ch.isalnum() or ch in "_-" else "_" for ch in label)
