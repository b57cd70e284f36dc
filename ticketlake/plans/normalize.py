"""Split the stored requests into a slim fact table and two lookup tables, and put them together again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.dimension import checked_broadcast
from ticketlake.plans.lookups import LOCATION_COLUMNS
from ticketlake.schema import FACT_COLUMNS
from ticketlake.sources.tables import read_store
from ticketlake.store import workspace

COMPLAINT_COLUMNS = ("complaint_type", "descriptor")
# Each lookup table's id and the columns it stands for.
LOOKUPS = {"complaint_id": COMPLAINT_COLUMNS, "location_id": LOCATION_COLUMNS}


def _replace_by_id(fact: DataFrame, lookup: DataFrame, id_name: str) -> DataFrame:
    """``fact`` with the id of its lookup row in place of the columns that the lookup holds."""
    columns = LOOKUPS[id_name]
    keys = checked_broadcast(lookup.select(id_name, *[F.col(c).alias(f"_{c}") for c in columns]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return fact.join(keys, same).drop(*columns, *[f"_{c}" for c in columns])


def write_normalized(fact: DataFrame, folder: str) -> None:
    """Write ``requests``, ``complaint_id`` and ``location_id`` tables to ``folder``.

    A lookup has one row per distinct combination of its columns, NULL being a value. Its ids are
    given once and stored before anything joins them, so a repeated task can't change them.
    """
    spark, slim = fact.sparkSession, fact.select(*FACT_COLUMNS)
    for id_name, columns in LOOKUPS.items():
        distinct = fact.select(*columns).distinct()
        distinct.select(F.monotonically_increasing_id().alias(id_name), "*").write.parquet(f"{folder}/{id_name}")
        slim = _replace_by_id(slim, spark.read.parquet(f"{folder}/{id_name}"), id_name)
    slim.write.parquet(f"{folder}/requests")


def read_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The full requests, with both ids, from the tables that ``write_normalized`` wrote.

    The long lookup of locations comes first: its join moves the requests, still without their complaint texts.
    """
    rows = spark.read.parquet(f"{folder}/requests")
    for id_name in reversed(LOOKUPS):
        rows = rows.join(checked_broadcast(spark.read.parquet(f"{folder}/{id_name}")), id_name)
    return rows.select(*FACT_COLUMNS, *LOOKUPS)


def normalize_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the stored requests and return them as read back from the three tables."""
    folder = workspace(spark, "normalized-requests")
    write_normalized(read_store(spark, root).select(*FACT_COLUMNS), folder)
    return read_normalized(spark, folder)
