"""Conforming fetched text rows into typed source rows.

Fetched rows arrive as CSV text: a missing value may be empty text or one of the usual missing-value
tokens. Conforming turns those into NULL, converts the coordinates to numbers and leaves every
other value exactly as fetched (no trimming, no case change, leading zeros kept, dates as text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.schema import MISSING_VALUE_TOKENS, NUMERIC_COLUMNS, SOURCE_COLUMNS

# A coordinate text converts when it is a plain decimal number (optionally with an exponent).
DECIMAL_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _missing_to_null(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def conform_text(c: Column) -> Column:
    """NULL for a missing-value token, else the text unchanged."""
    return _missing_to_null(c.cast("string"))


def conform_number(c: Column) -> Column:
    """Double for decimal-number text, NULL for anything else; numeric input passes through."""
    text = c.cast("string")
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def conform_source_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``keep`` columns then the 41 source columns by name, conformed.

    Missing source columns raise an error rather than being filled, so a page or feed whose
    header lacks a column never yields shifted or silently empty values.
    """
    present = set(df.columns)
    absent = [c for c in SOURCE_COLUMNS if c not in present]
    if absent:
        raise ValueError(f"source rows lack columns: {', '.join(absent)}")
    cols = [F.col(k) for k in keep]
    for name in SOURCE_COLUMNS:
        c = F.col(name)
        cols.append((conform_number(c) if name in NUMERIC_COLUMNS else conform_text(c)).alias(name))
    return df.select(*cols)


def conform_feed(feed: DataFrame) -> DataFrame:
    """One typed row per fetched row (repeated landings kept): page, pos, run_no, 41 source columns."""
    return conform_source_columns(feed, keep=("page", "pos", "run_no"))
