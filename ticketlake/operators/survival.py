"""Quantiles of waiting times of which some haven't ended yet (the product-limit estimate).

Leaving out what still waits makes slow groups look fast. The estimate counts such a row among those at risk
until the time it has been seen for, and no further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.store import written

# Shares closer than this count as equal, as sums of logarithms aren't exact.
TOLERANCE = 1e-10


def survival_quantiles(rows: DataFrame, group: str, shares: Sequence[float]) -> DataFrame:
    """For each ``group``: ``ended``, ``waiting`` and ``times``, one time for each of ``shares``.

    ``rows`` has the group, ``days`` (a double, not negative) and ``ended``. A share's time is the least ended
    time after which at most that share is still waiting by the estimate, null if it never gets there.

    A group may hold most rows. So equal times are counted first, and the running sums are taken within
    whole days: one task sees one day of a group, and only the sums of days are added up over a group.
    """
    times = rows.groupBy(group, "days").agg(F.count_if("ended").alias("ends"), F.count(F.lit(1)).alias("rows"))
    times = written(times.withColumn("day", F.floor("days")), "waiting-times")

    after = Window.partitionBy(group).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy(group, "day").agg(F.sum("rows").alias("in_day"))
    days = days.select(F.col(group).alias("_g"), F.col("day").alias("_d"), F.coalesce(F.sum("in_day").over(after), F.lit(0)).alias("later"))
    in_day = Window.partitionBy(group, "day")
    at_risk = F.col("later") + F.sum("rows").over(in_day.orderBy(F.desc("days")))
    known = times.join(days, F.col(group).eqNullSafe(F.col("_g")) & (F.col("day") == F.col("_d"))).drop("_g", "_d")
    known = known.withColumn("at_risk", at_risk)
    # The logarithm of the share that a time leaves waiting; none is left if all at risk end then.
    left = F.when(F.col("ends") == F.col("at_risk"), F.lit(float("-inf"))).otherwise(F.log1p(-F.col("ends") / F.col("at_risk")))
    known = written(known.withColumn("left", left), "waiting-risks")

    before = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = known.groupBy(group, "day").agg(F.sum("left").alias("in_day"))
    sums = sums.select(F.col(group).alias("_g"), F.col("day").alias("_d"), F.coalesce(F.sum("in_day").over(before), F.lit(0.0)).alias("earlier"))
    curve = known.join(sums, F.col(group).eqNullSafe(F.col("_g")) & (F.col("day") == F.col("_d")))
    waiting = F.exp(F.col("earlier") + F.sum("left").over(in_day.orderBy("days")))
    reached = [F.min(F.when((F.col("ends") > 0) & (F.col("waiting") <= share + TOLERANCE), F.col("days"))) for share in shares]
    totals = [F.sum("ends").alias("ended"), (F.sum("rows") - F.sum("ends")).alias("waiting")]
    return curve.withColumn("waiting", waiting).groupBy(group).agg(*totals, F.array(*reached).alias("times"))
