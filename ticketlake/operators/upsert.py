"""Keyed merges for the fact table and the type-1 agency dimension.

Spark has no MERGE on plain Parquet, so a merge is an anti-join of the stored rows against the
batch keys followed by a union with the batch; the result is written as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.dimension import checked_broadcast
from ticketlake.schema import FACT_COLUMNS

# Batches with at most this many distinct keys are broadcast into the anti-join.
BROADCAST_BATCH_KEYS = 2_000_000


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str = "unique_key", columns=FACT_COLUMNS) -> DataFrame:
    """Stored rows whose key is NULL or absent from the batch, plus every batch row.

    A batch row replaces the stored row whole, even where its values are older or NULL. Keys
    compare as exact text; NULL never matches, so NULL-key rows on both sides are all kept.
    """
    cols = list(columns)
    keys = batch.select(F.col(key).alias("_bk")).where(F.col("_bk").isNotNull())
    kept = stored.join(checked_broadcast(keys, BROADCAST_BATCH_KEYS), F.col(key) == F.col("_bk"), "left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def chosen_agency_names(staged: DataFrame) -> DataFrame:
    """One name per non-NULL code: among its distinct (code, name) pairs, the one first seen latest.

    A NULL name counts as a value. Arrival order is (page, pos).
    """
    pairs = (
        staged.where(F.col("agency").isNotNull())
        .groupBy("agency", "agency_name")
        .agg(F.min(F.struct("page", "pos")).alias("first_seen"))
    )
    return pairs.groupBy("agency").agg(F.max_by("agency_name", "first_seen").alias("agency_name"))


def upsert_agencies(agencies: DataFrame, staged: DataFrame) -> DataFrame:
    """Type-1 upsert: codes in the batch take their chosen name; other codes stay as they were."""
    chosen = chosen_agency_names(staged)
    kept = agencies.join(chosen.select("agency"), "agency", "left_anti")
    return kept.select("agency", "agency_name").unionByName(chosen)
