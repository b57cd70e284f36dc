"""Date handling: the store keeps dates as source text and parses them on use.

A date text parses when it is exactly ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS``, optionally with ``.`` and one to six fraction digits, and names a real calendar date
and time. Parsed values are wall-clock ``timestamp_ntz`` so no session time zone or daylight-saving
shift ever applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date text; the calendar check is left to the cast.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Parse a date text to ``timestamp_ntz``; anything malformed or impossible gives NULL.

    The pattern test rejects shapes the cast would accept loosely (``2025-1-01``, padded text);
    ``try_cast`` rejects impossible dates such as ``2025-02-30``. Typed timestamps pass through.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock days from ``start`` to ``end`` with the fraction kept (seconds / 86400).

    Subtracting two ``timestamp_ntz`` values gives an interval with no time zone (and so none of
    its daylight-saving gaps) involved; it is read back as whole microseconds, then divided.
    """
    interval = _col(end) - _col(start)
    micros = (interval.cast("interval second").cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")
    return micros / F.lit(86_400_000_000.0)


def month_label(ts: str | Column) -> Column:
    """Calendar month of a wall-clock timestamp as ``YYYY-MM`` text."""
    return F.date_format(_col(ts).cast("date"), "yyyy-MM")


def ntz_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal for a naive wall-clock datetime, free of any time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _as_date(as_of: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def day_window(as_of: dt.date | dt.datetime | str, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive window from 00:00:00 ``days`` days before ``as_of`` to 23:59:59 on ``as_of``."""
    day = _as_date(as_of)
    lo = dt.datetime.combine(day - dt.timedelta(days=days), dt.time(0, 0, 0))
    hi = dt.datetime.combine(day, dt.time(23, 59, 59))
    return lo, hi


def calendar_month_window(as_of: dt.date | dt.datetime | str, months: int = 13) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive window of ``months`` calendar months ending with the as-of month, up to as_of 23:59:59."""
    day = _as_date(as_of)
    index = day.year * 12 + (day.month - 1) - (months - 1)
    lo = dt.datetime(index // 12, index % 12 + 1, 1)
    hi = dt.datetime.combine(day, dt.time(23, 59, 59))
    return lo, hi
