"""Streaming sinks: results do not depend on how the stream is split, stopped or restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ticketlake.schema import  SOURCE_COLUMNS
from ticketlake.sources.tables import read_feed
from ticketlake.streaming.alerts import MismatchAlertSink




def _land(spark, df, folder: str, names: list[str], pieces: list):
    """Land each piece as a single parquet file directly in ``folder``/in, with increasing mtimes."""
    os.makedirs(f"{folder}/in", exist_ok=True)
    out = []
    for i, (name, cond) in enumerate(zip(names, pieces)):
        tmp = f"{folder}/stage-{name}"
        df.where(cond).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = f"{folder}/in/{name}"
        os.link(f"{tmp}/{part}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        out.append(target)
    return out


def test_alerts_once_per_key_across_batches(spark, data_dir, scratch):
    feed = read_feed(spark, f"{data_dir}/odd")
    sink = MismatchAlertSink(spark, f"{scratch}/alerts")
    for i, run in enumerate((1, 2, 3)):
        sink(feed.where(F.col("run_no") == run), i)
    alerts = sink.alerts()
    assert alerts.count() == alerts.select("unique_key").distinct().count()


def test_alerts_name_the_first_arrival_in_any_order_of_batches(spark, scratch):
    # Made-up rows for the test: "a" disagrees in runs 1 and 2, "b" only in run 3.
    rows = [(run, run, 0, key, status, "2025-06-01") for run, key, status in [(1, "a", "Open"), (2, "a", "Pending"), (3, "b", "Open"), (3, "a", "Closed")]]
    feed = spark.createDataFrame(rows, "run_no int, page long, pos int, unique_key string, status string, closed_date string")
    feed = feed.select("*", *[F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS if c not in feed.columns])
    sink = MismatchAlertSink(spark, f"{scratch}/alerts")
    for i, run in enumerate((2, 3, 1)):
        sink(feed.where(F.col("run_no") == run), i)
    assert sorted((r["unique_key"], r["run_no"], r["status"]) for r in sink.alerts().collect()) == [("a", 1, "Open"), ("b", 3, "Open")]
