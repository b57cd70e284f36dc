"""Months in which a borough's requests moved to a lasting new level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import month_label
from ticketlake.operators.level_shifts import monthly_levels
from ticketlake.plans.demand import daily_request_counts
from ticketlake.schema import UNSPECIFIED_BOROUGH
from ticketlake.sources.tables import read_store

LEVEL_SCHEMA = "borough string, from_month string, to_month string, requests bigint, requests_per_day double, change double"


def borough_level_shifts(fact: DataFrame) -> DataFrame:
    """Per borough and steady stretch of months: requests, requests a day and the change from the stretch before.

    The history runs from the first to the last day with requests in any borough. The requests collapse to one row
    per borough and month before a task sees a series.
    """
    days = daily_request_counts(fact).where(F.col("borough") != UNSPECIFIED_BOROUGH)
    months = days.groupBy("borough", month_label("day").alias("month")).agg(
        F.sum("requests").alias("requests"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    first, last = (months.agg(end).scalar().cast("string") for end in (F.min("first_day"), F.max("last_day")))
    series = months.select("borough", "month", "requests", first.alias("first_day"), last.alias("last_day"))
    return series.groupBy("borough").applyInPandas(monthly_levels, LEVEL_SCHEMA)


def borough_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return borough_level_shifts(read_store(spark, root))
