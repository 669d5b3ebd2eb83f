"""Time helpers: one-minute tumbling windows and ISO text in UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WINDOW = "1 minute"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def minute_window(time_col: str | Column, size: str = WINDOW) -> Column:
    """Epoch-aligned tumbling window struct<start, end> over a timestamp column."""
    return F.window(time_col, size)


def iso_utc(ts: Column) -> Column:
    """Timestamp as yyyy-MM-ddTHH:mm:ss.SSSZ in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), ISO_MILLIS)
