"""Timestamp formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starbrew.functions.text import ColumnOrName, _col

ISO_UTC_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
COMPACT_STAMP = "yyyyMMdd_HHmmss"


def _as_utc_wall_clock(ts: Column, session_tz: str) -> Column:
    # The instant whose rendering in the session zone shows the UTC wall clock of ``ts``.
    return F.to_utc_timestamp(ts, session_tz)


def utc_iso_seconds(c: ColumnOrName, session_tz: str) -> Column:
    """ISO-8601 UTC text cut to whole seconds, e.g. ``2024-03-05T06:00:00+00:00``."""
    return F.date_format(_as_utc_wall_clock(_col(c), session_tz), ISO_UTC_SECONDS)


def utc_compact_stamp(c: ColumnOrName, session_tz: str) -> Column:
    """``YYYYmmdd_HHMMSS`` in UTC, as used in snapshot file names."""
    return F.date_format(_as_utc_wall_clock(_col(c), session_tz), COMPACT_STAMP)


def stamp_from_name(c: ColumnOrName) -> Column:
    """The ``YYYYmmdd_HHMMSS`` event time embedded in a snapshot file name, as text.

    The fixed-width text sorts in time order, so it can be compared directly.
    """
    return F.regexp_extract(_col(c), r"_(\d{8}_\d{6})", 1)
