"""Consecutive 0-based numbering of rows in key order, without moving all rows into one task.

Rows are range-partitioned on the key, numbered within each range, and each range is shifted by
the number of rows in the ranges before it (one small count per range reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.store import workspace


def consecutive_index(df: DataFrame, key: str, name: str = "row_index", ranges: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row in ascending ``key`` order (keys unique)."""
    parts = ranges or max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Range bounds are sampled anew in every job, so the rows are written with the range they got.
    folder = workspace(df.sparkSession, "numbering")
    df.repartitionByRange(parts, key).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    counts = sorted(ranged.groupBy("_range").count().collect())
    offsets, start = [], 0
    for r, n in counts:
        offsets.append((int(r), start))
        start += int(n)
    shift = df.sparkSession.createDataFrame(offsets, "_range int, _offset long")
    local = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    numbered = ranged.withColumn("_local", local).join(F.broadcast(shift), "_range")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")
