"""Next-month demand per borough from the monthly borough counts.

The history runs from the first to the last regular month, and the forecast is for the month after it.
A month is regular if it has at least a hundredth of the busiest month's requests, so a few misdated
requests neither stretch the history nor move the target. Each borough's months (missing ones count as
zero) get a least-squares line, and the line's value one month on is the forecast, floored at zero. The
fit uses Spark's regression aggregates, so each borough's history collapses to a few sums inside one
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans.demand import demand_rows
from ticketlake.sources.tables import read_store

# Share of the busiest month's requests that makes a month part of the history.
REGULAR_SHARE = 0.01


def _month_index(month_text):
    """Months since year 0 for a 'YYYY-MM' label."""
    return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int") - 1


def monthly_volume_forecast(fact: DataFrame) -> DataFrame:
    """Per borough: the forecast month, forecast count, fitted trend per month and the history used."""
    rows = demand_rows(fact)
    counts = rows.groupBy("month", "borough").agg(F.count(F.lit(1)).alias("requests"))
    months = rows.groupBy(_month_index(F.col("month")).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    regular = months.where(F.col("n") >= REGULAR_SHARE * months.agg(F.max("n")).scalar())
    first, target = regular.agg(F.min("m")).scalar(), regular.agg(F.max("m") + 1).scalar()
    boroughs = counts.select("borough").distinct()
    # One row per borough and history month, generated per borough (no join of two tables).
    grid = boroughs.select(
        "borough", F.explode(F.sequence(first, target - F.lit(1))).alias("m")
    )
    indexed = counts.select("borough", _month_index(F.col("month")).alias("m"), "requests")
    series = grid.join(indexed, ["borough", "m"], "left").select(
        "borough", "m", F.coalesce(F.col("requests"), F.lit(0)).cast("double").alias("y")
    )
    fit = series.groupBy("borough").agg(
        F.regr_slope("y", "m").alias("slope"),
        F.regr_intercept("y", "m").alias("intercept"),
        F.max_by("y", "m").alias("last_month_requests"),
        F.count(F.lit(1)).alias("history_months"),
    )
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * target.cast("double"))
    label = F.format_string("%04d-%02d", F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int"))
    return fit.select(
        "borough",
        label.alias("forecast_month"),
        forecast.alias("forecast_requests"),
        F.col("slope").alias("trend_per_month"),
        "last_month_requests",
        "history_months",
    )


def monthly_volume_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_volume_forecast(read_store(spark, root))
