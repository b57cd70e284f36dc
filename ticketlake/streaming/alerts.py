"""One alert per request key, the first time a fetched row arrives whose status disagrees with its
closed date. The alert table itself is the de-duplication state: a micro-batch appends its earliest
qualifying row per key unless an earlier one is known. Micro-batches need not come in arrival order, so a later
one may correct an alert; reading takes the earliest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import is_mismatch
from ticketlake.sources.feed import conform_feed
from ticketlake.streaming.batchlog import BatchLog

ALERT_COLUMNS = ("unique_key", "run_no", "page", "pos", "status", "closed_date")


def earliest_per_key(rows: DataFrame) -> DataFrame:
    """The row of each request key that arrived first."""
    first = F.min_by(F.struct(*ALERT_COLUMNS), F.struct("run_no", "page", "pos")).alias("first")
    return rows.groupBy("unique_key").agg(first).select("first.*")


class MismatchAlertSink:
    """``foreachBatch`` sink appending first-time status/closed-date mismatch alerts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)

    def alerts(self) -> DataFrame:
        paths = self.log.paths("alerts")
        if not paths:
            schema = "unique_key string, run_no int, page bigint, pos int, status string, closed_date string"
            return self.spark.createDataFrame([], schema)
        return earliest_per_key(self.spark.read.parquet(*paths))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.applied(batch_id):
            return
        rows = conform_feed(batch).where(F.col("unique_key").isNotNull() & is_mismatch("status", "closed_date"))
        known = self.alerts().select(F.col("unique_key").alias("known_key"), F.struct("run_no", "page", "pos").alias("known_at"))
        is_known = (F.col("unique_key") == F.col("known_key")) & (F.col("known_at") <= F.struct("run_no", "page", "pos"))
        new = earliest_per_key(rows).join(known, is_known, "left_anti")
        path = f"{self.log.folder(batch_id)}/alerts"
        new.write.parquet(path)
        self.log.record(batch_id, {"alerts": path})
