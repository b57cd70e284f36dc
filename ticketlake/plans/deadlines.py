"""Whether requests were closed by the day they were due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import is_not_closed, parse_date_text
from ticketlake.operators.dimension import with_agency_name
from ticketlake.plans.lookups import high_water_marks
from ticketlake.sources.tables import read_agencies, read_store

OUTCOMES = ("in_time", "late", "overdue", "pending", "unclear")


def due_date_compliance(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: requests closed in time, closed late, overdue, still with time left, or unclear.

    Counted are requests with a valid created and due date in this order. An open one is overdue if its due
    date lies before the store's latest known time. ``missed_share`` is the share of late and overdue ones
    among those that can be judged. Rows collapse to counts per code before the names are joined.
    """
    last_seen = high_water_marks(fact).select(F.greatest("max_created", "max_resolution")).scalar()
    dates = {"created": "created_date", "due": "due_date", "closed": "closed_date"}
    rows = fact.select("agency", "status", "closed_date", *[parse_date_text(column).alias(name) for name, column in dates.items()])
    rows = rows.where(F.col("due") >= F.col("created"))
    is_open = F.col("closed_date").isNull() & is_not_closed("status")
    outcome = (
        F.when(F.col("closed") > F.col("due"), "late")
        .when(F.col("closed") >= F.col("created"), "in_time")
        .when(is_open & (F.col("due") < last_seen), "overdue")
        .when(is_open, "pending")
        .otherwise("unclear")
    )
    per_code = rows.select("agency", outcome.alias("outcome")).groupBy("agency").agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])
    per_name = with_agency_name(per_code, agencies).groupBy("agency_name").agg(*[F.sum(name).alias(name) for name in OUTCOMES])
    missed = F.col("late") + F.col("overdue")
    return per_name.withColumn("missed_share", F.try_divide(missed, F.col("in_time") + missed))


def due_date_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return due_date_compliance(read_store(spark, root), read_agencies(spark, root))
