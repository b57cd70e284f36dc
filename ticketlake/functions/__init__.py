"""Column expressions shared by the jobs; all run inside Spark's generated code (no Python UDFs)."""

from ticketlake.functions.dates import (
    DATE_TEXT_PATTERN,
    calendar_month_window,
    day_window,
    days_between,
    month_label,
    ntz_literal,
    parse_date_text,
)
from ticketlake.functions.labels import (
    closed_date_label,
    closed_label,
    is_mismatch,
    is_not_closed,
    percent_as_text,
    percent_of_total,
    resolved_label,
    round_half_even,
)

__all__ = [
    "DATE_TEXT_PATTERN",
    "calendar_month_window",
    "closed_date_label",
    "closed_label",
    "day_window",
    "days_between",
    "is_mismatch",
    "is_not_closed",
    "month_label",
    "ntz_literal",
    "parse_date_text",
    "percent_as_text",
    "percent_of_total",
    "resolved_label",
    "round_half_even",
]
