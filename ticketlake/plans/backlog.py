"""How the backlog of open requests moves from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import parse_date_text
from ticketlake.operators.dimension import with_agency_name
from ticketlake.sources.tables import read_agencies, read_store


def opened_requests(fact: DataFrame, *columns: str) -> DataFrame:
    """Requests that were open for a known time: ``columns``, ``created`` and ``closed`` (null: still open).

    Left out are requests without a valid created date, those closed before they were created, and
    those with status ``Closed`` but no valid closed date.
    """
    created, closed = parse_date_text("created_date"), parse_date_text("closed_date")
    dated = fact.select(*columns, "status", created.alias("created"), closed.alias("closed"))
    lost = F.col("closed").isNull() & F.col("status").eqNullSafe("Closed")
    valid = dated.where(F.col("created").isNotNull() & ~lost & (F.col("closed").isNull() | (F.col("closed") >= F.col("created"))))
    return valid.drop("status")


def daily_open_backlog(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Requests opened, closed and still open per agency name and day on which any opened or closed.

    Rows collapse to counts per code and day before the names are joined, so the running sum only sees one
    row per agency and day.
    """
    valid = opened_requests(fact, "agency")
    events = F.array(
        F.struct(F.col("created").cast("date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed").cast("date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    per_code = (
        valid.select("agency", F.inline(events))
        .where(F.col("day").isNotNull())
        .groupBy("agency", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    per_name = with_agency_name(per_code, agencies).groupBy("agency_name", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("agency_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_name.withColumn("still_open", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def daily_open_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_open_backlog(read_store(spark, root), read_agencies(spark, root))
