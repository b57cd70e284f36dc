"""Lookups over the stored requests: marks, joined names, dimension candidates and dirty values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import parse_date_text
from ticketlake.operators.dimension import checked_broadcast, with_agency_name
from ticketlake.schema import DATE_COLUMNS, SOURCE_COLUMNS
from ticketlake.sources.tables import read_agencies, read_store


def mark_columns() -> list[Column]:
    """Aggregates for the latest created and resolution-update times, ``max_created`` and ``max_resolution``."""
    dates = {"max_created": "created_date", "max_resolution": "resolution_action_updated_date"}
    return [F.max(parse_date_text(column)).alias(name) for name, column in dates.items()]


def high_water_marks(fact: DataFrame) -> DataFrame:
    """Latest parseable created and resolution-update instants; each NULL when none parses.

    Text that does not parse is ignored rather than compared as text.
    """
    return fact.agg(*mark_columns())


def requests_with_agency_name(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Every stored request with the agency name joined back, in source column order."""
    return with_agency_name(fact, agencies).select(*SOURCE_COLUMNS)


def unparseable_dates(fact: DataFrame) -> DataFrame:
    """One row per (request, date column) whose text is present but does not parse."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in DATE_COLUMNS]
    )
    cells = fact.select("unique_key", F.inline(entries))
    return cells.where(F.col("value").isNotNull() & parse_date_text("value").isNull())


def complaint_type_dimension(fact: DataFrame) -> DataFrame:
    """Distinct (complaint type, descriptor) pairs with request counts and distinct agency codes."""
    return fact.groupBy("complaint_type", "descriptor").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("agency").alias("agencies")
    )


LOCATION_COLUMNS = ("incident_address", "street_name", "city", "borough", "incident_zip", "latitude", "longitude")


def location_dimension(fact: DataFrame) -> DataFrame:
    """Distinct request locations (NULL a value in every part) with request counts."""
    return fact.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("requests"))


def _normalised_code(c):
    return F.upper(F.trim(c))


def agency_code_orphans(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Agency values of stored requests missing from the dimension, with a case/space-insensitive match."""
    counts = fact.groupBy("agency").agg(F.count(F.lit(1)).alias("requests"))
    dim = checked_broadcast(agencies.select("agency"))
    orphans = counts.join(dim, "agency", "left_anti")
    near = agencies.groupBy(_normalised_code(F.col("agency")).alias("_norm")).agg(F.min("agency").alias("near_match"))
    joined = orphans.join(checked_broadcast(near), _normalised_code(orphans["agency"]) == near["_norm"], "left")
    return joined.select("agency", "requests", "near_match")


def _pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_store(spark, root), read_agencies(spark, root)


def high_water_marks_job(spark: SparkSession, root: str) -> DataFrame:
    return high_water_marks(read_store(spark, root))


def requests_with_agency_name_job(spark: SparkSession, root: str) -> DataFrame:
    return requests_with_agency_name(*_pair(spark, root))


def unparseable_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return unparseable_dates(read_store(spark, root))


def complaint_type_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return complaint_type_dimension(read_store(spark, root))


def location_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return location_dimension(read_store(spark, root))


def agency_code_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return agency_code_orphans(*_pair(spark, root))
