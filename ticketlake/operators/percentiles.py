"""Exact percentiles with linear interpolation that scale past one task's memory.

``F.percentile`` keeps every distinct value of a group in one hash map, which does not survive a group holding
billions of distinct durations. Here each wanted rank is narrowed down by histograms instead: the values
between two bounds are counted in equal steps, and the step that holds the rank gives the next bounds. Once
few enough values lie between them, they are sorted and the rank is read off. Counts combine before the
shuffle, so no task ever holds more than a histogram or those few values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ticketlake.store import written

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Steps of one histogram, and the most values of a group that are sorted to find a rank.
STEPS = 4096
MOST_SORTED = 1_000_000


def _fma(x: float, y: float, z: float) -> float:
    fused = getattr(math, "fma", None)
    return fused(x, y, z) if fused is not None else x * y + z


def _interpolate_rows(lo: pd.Series, hi: pd.Series, frac: pd.Series) -> pd.Series:
    """``lo * (1 - frac) + hi * frac``, with ``lo * (1 - frac)`` and the sum rounded once (fused)."""
    out = []
    for a, b, d in zip(lo, hi, frac):
        if pd.isna(a) or pd.isna(b) or pd.isna(d):
            out.append(None)
        elif d == 0.0 or a == b:
            out.append(float(a))
        else:
            out.append(_fma(1.0 - d, a, b * d))
    return pd.Series(out, dtype="float64")


_interpolate = pandas_udf(_interpolate_rows, T.DoubleType())


def _lerp(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between neighbouring order statistics at fraction ``frac``.

    It runs on the final rows only (one per group and percentile), in a vectorised function,
    because Spark SQL has no fused multiply-add.
    """
    return _interpolate(lo, hi, frac)


def _between(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """The values inside the bounds of some rank, each once for all ranks with the same bounds."""
    bounds = ranks.select("_gk", "lo", "hi").distinct()
    return values.join(bounds, "_gk").where(F.col("value").between(F.col("lo"), F.col("hi")))


def _located(counts: DataFrame, ranks: DataFrame, order: str) -> DataFrame:
    """``ranks`` joined with the row of ``counts`` (number ``cnt``, ascending by ``order``) that holds each.

    ``below`` becomes the number of the group's values that come before that row.
    """
    so_far = Window.partitionBy("_gk", "lo").orderBy(order)
    placed = counts.withColumn("upto", F.sum("cnt").over(so_far)).join(ranks.drop("hi", "inside"), ["_gk", "lo"])
    first = F.col("below") + F.col("upto") - F.col("cnt")
    held = placed.where((first <= F.col("rank")) & (F.col("rank") < F.col("below") + F.col("upto")))
    return held.withColumn("below", first)


def _narrowed(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """``ranks`` with the bounds of the histogram step that each lies in.

    A step's bounds are the least and the greatest value in it. The two bounds before never fall into
    one step, so every round leaves fewer distinct values.
    """
    step = F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * STEPS)
    counted = _between(values, ranks).groupBy("_gk", "lo", step.alias("step"))
    steps = counted.agg(F.count(F.lit(1)).alias("cnt"), F.min("value").alias("least"), F.max("value").alias("greatest"))
    found = _located(steps, ranks, "step")
    return found.select("_gk", "rank", F.col("least").alias("lo"), F.col("greatest").alias("hi"), "below", F.col("cnt").alias("inside"))


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    most_sorted: int = MOST_SORTED,
) -> DataFrame:
    """Exact percentiles of ``value_col`` per group, interpolated at 0-based rank ``p * (n - 1)``.

    Returns one row per non-empty group and wanted percentile: the group columns (NULL is a group
    value), ``p``, ``n`` (count of non-NULL values) and ``value``. Values must be finite. A group is sorted in
    one task only where at most ``most_sorted`` values are left, or copies of a single one.
    """
    groups = list(group_cols)
    gk = F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0).alias("_all"))
    values = df.select(gk.alias("_gk"), F.col(value_col).cast("double").alias("value")).where(F.col("value").isNotNull())
    values = written(values, "percentile-values")

    sizes = values.groupBy("_gk").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    rank = F.col("p") * (F.col("n") - 1)
    plan = (
        sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("r0", F.floor(rank).cast("long"))
        .withColumn("r1", F.least(F.col("r0") + 1, F.col("n") - 1))
        .withColumn("frac", rank - F.col("r0"))
    )
    plan = written(plan, "percentile-plan")
    ranks = plan.select("_gk", F.explode(F.array("r0", "r1")).alias("rank"), "lo", "hi", F.lit(0).cast("long").alias("below"), F.col("n").alias("inside")).distinct()
    many = (F.col("inside") > most_sorted) & (F.col("lo") < F.col("hi"))
    while not ranks.where(many).isEmpty():
        ranks = written(_narrowed(values, ranks.where(many)).unionByName(ranks.where(~many)), "percentile-ranks")

    counts = _between(values, ranks).groupBy("_gk", "lo", "value").agg(F.count(F.lit(1)).alias("cnt"))
    found = _located(counts, ranks, "value").select("_gk", "rank", "value")
    picked = plan
    for name, at in (("r0", "v0"), ("r1", "v1")):
        picked = picked.join(found.select("_gk", F.col("rank").alias(name), F.col("value").alias(at)), ["_gk", name])
    out = picked.withColumn("value", _lerp(F.col("v0"), F.col("v1"), F.col("frac")))
    return out.select(*[F.col("_gk")[g].alias(g) for g in groups], "p", "n", "value")


def percentile_cutoff(df: DataFrame, value_col: str, p: float, most_sorted: int = MOST_SORTED) -> DataFrame:
    """One row (n, cutoff): the count of non-NULL values and their exact percentile ``p`` (NULL when none)."""
    exact = exact_percentiles(df, value_col, [p], most_sorted=most_sorted)
    return exact.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max("value").alias("cutoff"))
