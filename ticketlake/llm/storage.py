"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.store import workspace


def written(df: DataFrame, name: str, compression: str = "snappy", rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage with a table that outlives a lost executor and is computed once however often
    it is read. ``rows_at_once`` is for rows of several megabytes: tasks write and read so many together. By
    default these are thousands, whatever their size.
    """
    spark = df.sparkSession
    folder = workspace(spark, name)
    writer = df.write.option("compression", compression)
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def named(column: str) -> Column:
    """The column of exactly this name, which may hold dots and backticks."""
    return F.col("`" + column.replace("`", "``") + "`")
