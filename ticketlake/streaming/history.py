"""Every version of each request, so that the store can be read as it stood after any load run.

The stream only appends conformed rows to a lasting table, once each, however it is split, stopped or restarted.
When a version began and ended follows from the rows themselves, so no micro-batch looks up or rewrites
older ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.schema import FACT_COLUMNS
from ticketlake.sources.feed import conform_feed
from ticketlake.sources.tables import read_store
from ticketlake.store import workspace
from ticketlake.streaming.upserts import feed_stream

POSITION = ("run_no", "page", "pos")


def land_rows(feed: DataFrame, home: str) -> DataFrame:
    """Append all rows that ``feed``, a stream, has by now to the table in ``home``; returns that table.

    Progress is kept in ``home`` too: the next call with the same folder continues where this one stopped.
    """
    rows = conform_feed(feed).select(*POSITION, *FACT_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{home}/checkpoint")
    writer.trigger(availableNow=True).start(f"{home}/rows").awaitTermination()
    return feed.sparkSession.read.schema(rows.schema).parquet(f"{home}/rows")


def request_history(start: DataFrame, landed: DataFrame) -> DataFrame:
    """All versions of the requests in ``start``, the store before any run, and ``landed``, the rows of the runs.

    ``from_run`` is null for rows of ``start``, ``to_run`` for versions that are still current. A run delivers its
    first row for each key. That is a new version unless the row before it, by run, says the same; it ends
    all current ones of its key. Rows without a key can't replace each other, so each is a version that never ends.
    """
    request: Column = F.struct(*FACT_COLUMNS)
    has_key = F.col("unique_key").isNotNull()
    first = F.min_by(request, F.struct("page", "pos")).alias("request")
    delivered = landed.where(has_key).groupBy("unique_key", "run_no").agg(first)

    # Several stored rows of one key are no single version that a delivered row could repeat.
    stored = start.join(delivered.select("unique_key"), "unique_key", "left_semi").groupBy("unique_key")
    stored = stored.agg(F.count(F.lit(1)).alias("n"), F.any_value(request).alias("request"))
    before = stored.select("unique_key", F.lit(None).cast("int").alias("run_no"), F.when(F.col("n") == 1, F.col("request")).alias("request"))
    runs = Window.partitionBy("unique_key").orderBy(F.col("run_no").asc_nulls_first())
    steps = before.unionByName(delivered).withColumn("is_new", ~F.col("request").eqNullSafe(F.lag("request").over(runs)))
    new = steps.where(F.col("run_no").isNotNull() & F.col("is_new")).withColumn("to_run", F.lead("run_no").over(runs))

    replaced = new.groupBy("unique_key").agg(F.min("run_no").alias("to_run"))
    columns = ["from_run", "to_run", *FACT_COLUMNS]
    old = start.join(replaced, "unique_key", "left").withColumn("from_run", F.lit(None).cast("int"))
    keyless = landed.where(~has_key).dropDuplicates(list(POSITION)).withColumn("to_run", F.lit(None).cast("int"))
    versions = new.select(F.col("run_no").alias("from_run"), "to_run", "request.*")
    return old.select(*columns).unionByName(versions).unionByName(keyless.withColumnRenamed("run_no", "from_run").select(*columns))


def store_after_run(history: DataFrame, run_no: int | None) -> DataFrame:
    """The stored requests as they stood after a run; None: before the first one."""
    if run_no is None:
        return history.where(F.col("from_run").isNull()).select(*FACT_COLUMNS)
    began = F.col("from_run").isNull() | (F.col("from_run") <= run_no)
    return history.where(began & (F.col("to_run").isNull() | (F.col("to_run") > run_no))).select(*FACT_COLUMNS)


def stream_request_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of the dataset's store after its whole feed has streamed in."""
    landed = land_rows(feed_stream(spark, root, "request_feed.parquet"), workspace(spark, "request-history"))
    return request_history(read_store(spark, root), landed)
