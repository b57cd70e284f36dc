"""Publishing running high-water marks from a stateful streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.streaming.batchlog import BatchLog


class MarkSink:
    """``foreachBatch`` sink for the complete-mode maxima of the stream: each batch writes the
    marks combined with the starting marks as a new version, once per batch id."""

    def __init__(self, spark: SparkSession, root: str, starting_marks: DataFrame):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.starting = starting_marks.select("max_created", "max_resolution")

    def marks(self) -> DataFrame:
        latest = self.log.latest("marks")
        return self.spark.read.parquet(latest) if latest else self.starting

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.applied(batch_id):
            return
        path = f"{self.log.folder(batch_id)}/marks"
        combined = self.starting.unionByName(batch.select("max_created", "max_resolution"))
        combined.agg(F.max("max_created").alias("max_created"), F.max("max_resolution").alias("max_resolution")).write.parquet(path)
        self.log.record(batch_id, {"marks": path})
