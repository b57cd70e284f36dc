"""How time to close moves from month to month, from small summaries instead of the requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.dimension import with_named_agency
from ticketlake.plans.durations import request_durations
from ticketlake.sources.tables import read_agencies, read_store
from ticketlake.store import written

# Size of a quantile sketch: rank errors stay near a sixth of a percent, also after merging.
SKETCH_SIZE = 2000
# Months that a figure of the trend covers: its own and the twelve before it.
TREND_MONTHS = 13


def monthly_summaries(fact: DataFrame) -> DataFrame:
    """Per agency code and month of closing: ``requests`` and a mergeable sketch of their days to close.

    ``month`` is the number of months since year 0. The summaries hold codes, not names, so that a renamed
    agency needs no new ones. Only a sketch leaves each task, however many requests an agency has.
    """
    rows = request_durations(fact).where((F.col("days_to_close") >= 0) & F.col("agency").isNotNull())
    month = F.year("closed") * 12 + F.month("closed") - 1
    summary = [F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_double("days_to_close", SKETCH_SIZE).alias("sketch")]
    return rows.groupBy("agency", month.alias("month")).agg(*summary)


def trailing_time_to_close(summaries: DataFrame, agencies: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Per agency name and month in which it closed requests: count, median and 95th percentile of days to
    close over that month and the ``months - 1`` before it, from stored ``summaries`` alone."""
    named = with_named_agency(summaries, agencies)
    windows = named.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).withColumn("month", F.col("month") + F.col("later"))
    merged = windows.groupBy("agency_name", "month").agg(
        F.bool_or(F.col("later") == 0).alias("has_own"),
        F.sum("requests").alias("count"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    median, p95 = (F.kll_sketch_get_quantile_double("sketch", F.lit(share)) for share in (0.5, 0.95))
    return merged.where("has_own").select("agency_name", label.alias("month"), "count", median.alias("median_days"), p95.alias("p95_days"))


def time_to_close_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """The trend of all months; the summaries are written first and answer it without the requests."""
    summaries = written(monthly_summaries(read_store(spark, root)), "monthly-summaries")
    return trailing_time_to_close(summaries, read_agencies(spark, root))
