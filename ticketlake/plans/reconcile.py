"""Compare the store with what the source delivered, so that lost or stale requests show."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans.loads import replay_feed_runs_job
from ticketlake.schema import FACT_COLUMNS
from ticketlake.sources.feed import conform_feed
from ticketlake.sources.tables import read_feed


def delivered_requests(feed: DataFrame) -> DataFrame:
    """Each key's row from the latest run that fetched it, first arrival within that run."""
    place = ["run_no", "page", "pos"]
    rows = conform_feed(feed).where(F.col("unique_key").isNotNull())
    order = F.struct(-F.col("run_no"), "page", "pos")
    latest = rows.groupBy(F.col("unique_key").alias("_k")).agg(F.min_by(F.struct(*place, *FACT_COLUMNS), order).alias("_r"))
    return latest.select("_r.*")


def reconcile_store(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered requests that ``stored`` lacks (``missing``) or holds with other values (``different``).

    ``changed_columns`` names the columns whose delivered value no stored row of the key has. Each
    stored row gives one number with a bit per equal column, so a key that is stored many times is
    combined before the shuffle. NULL equals NULL.
    """
    found = stored.where(F.col("unique_key").isNotNull()).select(
        F.col("unique_key").alias("_key"), F.struct(*FACT_COLUMNS).alias("_stored")
    )
    bits = {c: 1 << i for i, c in enumerate(sorted(FACT_COLUMNS))}
    equal = [F.when(F.col(c).eqNullSafe(F.col("_stored")[c]), F.lit(b).cast("long")).otherwise(F.lit(0).cast("long")) for c, b in bits.items()]
    same = F.when(F.col("_key").isNotNull(), reduce(lambda a, b: a.bitwiseOR(b), equal))
    compared = delivered.join(found, F.col("unique_key") == F.col("_key"), "left").select("unique_key", "run_no", "page", "pos", same.alias("same"))
    per_key = compared.groupBy("unique_key", "run_no", "page", "pos").agg(F.bit_or("same").alias("any"), F.max("same").alias("best"))
    # All bits set is the largest number possible.
    wrong = per_key.where(F.col("best").isNull() | (F.col("best") < sum(bits.values())))
    names = [F.when(F.col("any").bitwiseAND(F.lit(b).cast("long")) == 0, F.lit(c)) for c, b in bits.items()]
    return wrong.select(
        "unique_key",
        F.when(F.col("best").isNull(), "missing").otherwise("different").alias("problem"),
        "run_no",
        "page",
        "pos",
        F.when(F.col("best").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*names))).alias("changed_columns"),
    )


def reconcile_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every fetched run, then compare the resulting store with the whole feed."""
    return reconcile_store(replay_feed_runs_job(spark, root), delivered_requests(read_feed(spark, root)))
