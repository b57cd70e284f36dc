"""Joins against small dimension-like tables, broadcast only behind a row-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped to every executor; beyond it joins shuffle on the key.
DEFAULT_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever the table size.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_agency_name(
    rows: DataFrame,
    agencies: DataFrame,
    code_col: str = "agency",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join the agency name onto ``rows`` by exact code; unmatched and NULL codes get NULL.

    ``agencies`` must hold each code at most once (it is the dimension's key), so the row count of
    ``rows`` is preserved.
    """
    dim = agencies.select(F.col("agency").alias("_dim_code"), F.col("agency_name").alias("_dim_name"))
    joined = rows.join(
        checked_broadcast(dim, max_broadcast_rows), F.col(code_col) == F.col("_dim_code"), "left"
    )
    return joined.drop("_dim_code").withColumnRenamed("_dim_name", "agency_name")


def with_named_agency(
    rows: DataFrame,
    agencies: DataFrame,
    code_col: str = "agency",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join rows to the agencies that have a non-NULL name; rows without one drop out."""
    dim = agencies.where(F.col("agency_name").isNotNull()).select(
        F.col("agency").alias("_dim_code"), F.col("agency_name").alias("_dim_name")
    )
    joined = rows.join(
        checked_broadcast(dim, max_broadcast_rows), F.col(code_col) == F.col("_dim_code"), "inner"
    )
    return joined.drop("_dim_code").withColumnRenamed("_dim_name", "agency_name")
