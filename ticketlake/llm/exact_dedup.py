"""Exact deduplication by sorting contents.

Sampled splitters cut the sorted order of all texts into ranges, each range is sorted by itself, and
neighbours are compared in full: equal texts stand next to each other. A text so common that a
splitter falls inside it lies in several ranges; only such runs are added up across ranges.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.storage import written

# Characters of a text that splitters hold; ties in them are split by id.
SPLITTER_CHARS = 64
SAMPLES_PER_RANGE = 20
LOWEST = -(2**63)


def _splitters(keyed: DataFrame, ranges: int) -> list[dict]:
    """``ranges - 1`` ascending splitters from a sample of about ``SAMPLES_PER_RANGE`` rows each."""
    rows = keyed.count()
    if not rows:
        return []
    share = min(1.0, SAMPLES_PER_RANGE * ranges / rows)
    sample = keyed.select("head", "order_id").sample(share, seed=7).collect()
    ordered = sorted((r["head"], r["order_id"]) for r in sample)
    step = len(ordered) / ranges
    cuts = dict.fromkeys(ordered[int(k * step)] for k in range(1, ranges) if int(k * step) < len(ordered))
    return [{"head": h, "order_id": i} for h, i in cuts]


def _range_of(splitters: list[dict]) -> tuple[Column, Column]:
    """The number of splitters at or below a row's key, by binary search, and whether its text may
    go on in a neighbouring range."""
    if not splitters:
        return F.lit(0), F.lit(False)
    table = F.from_json(F.lit(json.dumps(splitters)), "array<struct<head:string,order_id:bigint>>")
    key = F.struct("head", "order_id")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(math.ceil(math.log2(len(splitters) + 1))))])
    place = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when((at + step <= len(splitters)) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at),
    )
    heads = F.transform(table, lambda s: s["head"])
    return place, F.array_contains(heads, F.col("head"))


def mark_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "min",
    normalise=lambda text: text,
    carry: bool = False,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when ``normalise(text)`` (a column function) is identical; null counts as
    empty. The row with the smallest id of a group stays, or the largest with ``keep="max"``; a row
    without an id stays only where no other has one. Of repeated rows with the same id and text one
    stays. With ``carry`` each row's own columns come along as the struct ``row``.
    """
    spark = documents.sparkSession
    best, order = (F.max, F.col("id").desc_nulls_last()) if keep == "max" else (F.min, F.col("id").asc_nulls_last())
    keyed = documents.select(
        F.col(id_column).alias("id"),
        F.substring(F.coalesce(normalise(F.col(text_column)), F.lit("")), 1, SPLITTER_CHARS).alias("head"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(LOWEST)).alias("order_id"),
        (F.struct("*") if carry else F.struct(F.col(text_column))).alias("row"),
    )
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place, divided = _range_of(_splitters(keyed, ranges))
    # Each text moves once, as it is; what it is compared by comes after the shuffle.
    dealt = keyed.select("id", place.alias("range"), divided.alias("divided"), "row").repartition("range")
    dealt = dealt.withColumn("text", F.coalesce(normalise(F.col("row")[text_column]), F.lit("")))

    in_order = Window.partitionBy("range").orderBy("text", order)
    neighbours = dealt.select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.coalesce(F.col("text") != F.lag("text").over(in_order), F.lit(True)).alias("starts"),
    ).select("id", "range", "divided", "place", "starts", F.sha2("text", 256).alias("text_sha256"), *(["row"] if carry else []))
    runs = neighbours.withColumn("run", F.sum(F.col("starts").cast("long")).over(Window.partitionBy("range").orderBy("place")))
    run = Window.partitionBy("range", "run")
    local = written(runs.withColumn("keep_id", best("id").over(run)).withColumn("group_size", F.count("*").over(run)), "dedup-runs")

    # Only texts that may lie in several ranges go through a join.
    parts = local.filter("divided")
    across = parts.filter("starts").groupBy("text_sha256").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    merged = local.filter("NOT divided").unionByName(parts.drop("keep_id", "group_size").join(across, "text_sha256"))
    return merged.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("starts") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
        *(["row"] if carry else []),
    )


def drop_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept."""
    return mark_duplicates(documents, carry=True, **options).filter("kept").select("row.*")
