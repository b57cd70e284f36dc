"""Status predicates, audit labels and numeric formatting used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.schema import CLOSED_STATUS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_not_closed(status: str | Column) -> Column:
    """True for a present status other than exactly ``Closed`` ('closed' and 'Closed ' count as open)."""
    s = _col(status)
    return s.isNotNull() & (s != F.lit(CLOSED_STATUS))


def is_mismatch(status: str | Column, date_text: str | Column) -> Column:
    """Status disagrees with the presence of a date: closed without it, or not closed with it.

    A NULL status never qualifies. Presence tests the stored value, so malformed text counts as present.
    """
    s = _col(status)
    return s.isNotNull() & ((s == F.lit(CLOSED_STATUS)) == _col(date_text).isNull())


def closed_label(status: str | Column) -> Column:
    """'Closed' for exactly ``Closed``, else 'Not Closed' (NULL status included)."""
    return F.when(_col(status) == F.lit(CLOSED_STATUS), F.lit("Closed")).otherwise(F.lit("Not Closed"))


def resolved_label(date_text: str | Column) -> Column:
    """'Unresolved' when the resolution date is missing, else 'Resolved'."""
    return F.when(_col(date_text).isNull(), F.lit("Unresolved")).otherwise(F.lit("Resolved"))


def closed_date_label(date_text: str | Column) -> Column:
    """'No Closed Date' when the closed date is missing, else 'Closed Date Present'."""
    return F.when(_col(date_text).isNull(), F.lit("No Closed Date")).otherwise(F.lit("Closed Date Present"))


def percent_of_total(count: str | Column, total: str | Column) -> Column:
    """``(count / total) * 100`` as a double, unrounded; NULL when the total is NULL or zero."""
    return F.try_divide(_col(count).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def percent_as_text(pct: str | Column) -> Column:
    """Plain decimal text with exactly six digits after the point, rounded half away from zero."""
    return _col(pct).cast("decimal(38,6)").cast("string")


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round by scaling, rounding half to even, and scaling back (1.015 -> 1.01, 0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
