"""First-arrival de-duplication by key that holds up under a hot key.

A window partitioned by key would send every copy of a hot key to one task. Here rows collapse
with ``min_by`` over the arrival order instead: partial aggregation keeps one row per key in each
map task, so only one row per key and task crosses the shuffle whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(
    rows: DataFrame,
    key: str = "unique_key",
    order: Sequence[str] = ("page", "pos"),
) -> DataFrame:
    """Keep, per non-NULL ``key``, the row first in ``order``; keep every NULL-key row once per position.

    Rows equal in ``order`` are copies of one landed row and count once, for NULL keys too.
    Column order is preserved.
    """
    cols = rows.columns
    order = list(order)
    is_null = F.col(key).isNull()
    grouped = rows.groupBy(
        F.col(key).alias("_k"),
        *[F.when(is_null, F.col(o)).alias(f"_n{i}") for i, o in enumerate(order)],
    ).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order])).alias("_row"))
    return grouped.select(*[F.col("_row")[c].alias(c) for c in cols])


def distinct_positions(rows: DataFrame, order: Sequence[str] = ("page", "pos")) -> DataFrame:
    """One row per position: landed copies (equal in ``order``) count once."""
    return rows.dropDuplicates(list(order))
