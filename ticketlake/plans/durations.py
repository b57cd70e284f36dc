"""Time-to-close reports: durations per request, the global outlier trim and per-agency statistics.

Candidates are requests of a named agency whose created and closed dates both parse, with
non-negative duration. The trim drops every candidate at or above the exact 99.99th percentile of
all candidates (so rows tied at the maximum go). Reports that trim write the candidates' few columns once,
as both the cutoff and the statistics read them. The cutoff comes from the scalable exact percentile operator
and enters the filter as a scalar subquery, so no detail row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import days_between, is_not_closed, parse_date_text, round_half_even
from ticketlake.operators.dimension import with_named_agency
from ticketlake.operators.percentiles import exact_percentiles, percentile_cutoff
from ticketlake.operators.survival import survival_quantiles
from ticketlake.plans.lookups import high_water_marks
from ticketlake.sources.tables import read_agencies, read_store
from ticketlake.store import written

# Percentile at which the time-to-close report trims long durations.
TRIM_PERCENTILE = 0.9999
# Rank accuracy of the approximate cutoff: rank error at most n / 100,000.
APPROX_ACCURACY = 100_000


def request_durations(fact: DataFrame) -> DataFrame:
    """Per request whose created and closed dates both parse: both instants and the days between."""
    parsed = fact.select(
        "unique_key",
        "agency",
        parse_date_text("created_date").alias("created"),
        parse_date_text("closed_date").alias("closed"),
    ).where(F.col("created").isNotNull() & F.col("closed").isNotNull())
    return parsed.withColumn("days_to_close", days_between("created", "closed"))


def close_candidates(fact: DataFrame, agencies: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Non-negative days to close of requests of a named agency: (agency_name, *extra, days)."""
    rows = fact.select("agency", *extra, "created_date", "closed_date").where(
        F.col("created_date").isNotNull() & F.col("closed_date").isNotNull()
    )
    days = days_between(parse_date_text("created_date"), parse_date_text("closed_date"))
    rows = rows.select("agency", *extra, days.alias("days")).where(F.col("days") >= 0)
    return with_named_agency(rows, agencies).select("agency_name", *extra, "days")


def duration_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and sample deviation (rounded half to even at two places) and count per key."""
    out = rows.groupBy(*keys).agg(
        F.avg("days").alias("avg_days_to_close"),
        F.stddev_samp("days").alias("std_days_to_close"),
        F.count(F.lit(1)).alias("count"),
    )
    return out.select(
        *keys,
        round_half_even("avg_days_to_close").alias("avg_days_to_close"),
        round_half_even("std_days_to_close").alias("std_days_to_close"),
        "count",
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def trim_cutoff(candidates: DataFrame) -> Column:
    """The exact global 99.99th percentile of candidate days, as a scalar subquery column."""
    return percentile_cutoff(candidates, "days", TRIM_PERCENTILE).select("cutoff").scalar()


def time_to_close(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: trimmed mean, deviation and count of days to close, ascending by name."""
    cands = written(close_candidates(fact, agencies), "close-candidates")
    return duration_stats(cands.where(F.col("days") < trim_cutoff(cands)), ["agency_name"])


def time_to_close_by_complaint_type(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """As time_to_close, after the same single global trim, per agency name and complaint type."""
    cands = written(close_candidates(fact, agencies, extra=("complaint_type",)), "close-candidates")
    kept = cands.where(F.col("days") < trim_cutoff(cands.select("days")))
    return duration_stats(kept, ["agency_name", "complaint_type"])


def time_to_close_untrimmed(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: statistics of every non-negative duration, without the percentile trim."""
    return duration_stats(close_candidates(fact, agencies), ["agency_name"])


def days_to_close_cutoff(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row: candidate count, the exact cutoff and how many candidates it drops."""
    cands = written(close_candidates(fact, agencies).select("days"), "close-candidates")
    cut = written(percentile_cutoff(cands, "days", TRIM_PERCENTILE), "cutoff")
    cutoff = cut.select("cutoff").scalar()
    dropped = cands.agg(F.count_if(F.col("days") >= cutoff).alias("dropped")).select("dropped").scalar()
    return cut.select("n", "cutoff", dropped.alias("dropped"))


def approx_time_to_close(fact: DataFrame, agencies: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """time_to_close with the cutoff from a quantile sketch (rank error at most n / accuracy)."""
    cands = close_candidates(fact, agencies)
    cutoff = cands.agg(F.percentile_approx("days", TRIM_PERCENTILE, accuracy)).scalar()
    return duration_stats(cands.where(F.col("days") < cutoff), ["agency_name"])


def time_to_close_bounds(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: count and exact 2.5th and 97.5th percentiles of days to close (untrimmed)."""
    cands = close_candidates(fact, agencies)
    pct = exact_percentiles(cands, "days", [0.025, 0.975], ["agency_name"])
    out = pct.groupBy("agency_name").agg(
        F.max("n").alias("count"),
        F.max(F.when(F.col("p") == 0.025, F.col("value"))).alias("p025_days"),
        F.max(F.when(F.col("p") == 0.975, F.col("value"))).alias("p975_days"),
    )
    return out.orderBy("agency_name")


def time_to_close_with_open(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: quartiles of days to close that also count the requests still open.

    An open request has been waiting until the store's latest known time. A quartile is null where too few of
    the agency's requests have been closed to tell it.
    """
    last_seen = high_water_marks(fact).select(F.greatest("max_created", "max_resolution")).scalar()
    created, closed = parse_date_text("created_date"), parse_date_text("closed_date")
    is_open = F.col("closed_date").isNull() & is_not_closed("status")
    rows = fact.select("agency", created.alias("created"), closed.alias("closed"), is_open.alias("open"))
    rows = rows.where(F.col("created").isNotNull() & ((F.col("closed") >= F.col("created")) | F.col("open")))
    waited = days_between("created", F.coalesce("closed", last_seen))
    named = with_named_agency(rows.select("agency", waited.alias("days"), F.col("closed").isNotNull().alias("ended")), agencies)
    quartiles = survival_quantiles(named, "agency_name", (0.75, 0.5, 0.25))
    times = [F.col("times")[k].alias(name) for k, name in enumerate(("p25_days", "median_days", "p75_days"))]
    return quartiles.select("agency_name", F.col("ended").alias("closed"), F.col("waiting").alias("open"), *times)


def approx_time_to_close_bounds(fact: DataFrame, agencies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """time_to_close_bounds from a per-group quantile sketch (rank error at most n / accuracy)."""
    cands = close_candidates(fact, agencies)
    out = cands.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("days", [0.025, 0.975], accuracy).alias("q"),
    )
    return out.select(
        "agency_name", "count", F.col("q")[0].alias("p025_days"), F.col("q")[1].alias("p975_days")
    ).orderBy("agency_name")


def _both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_store(spark, root), read_agencies(spark, root)


def request_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return request_durations(read_store(spark, root))


def time_to_close_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close(*_both(spark, root))


def time_to_close_by_complaint_type_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_by_complaint_type(*_both(spark, root))


def time_to_close_untrimmed_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_untrimmed(*_both(spark, root))


def days_to_close_cutoff_job(spark: SparkSession, root: str) -> DataFrame:
    return days_to_close_cutoff(*_both(spark, root))


def approx_time_to_close_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_time_to_close(*_both(spark, root))


def time_to_close_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_bounds(*_both(spark, root))


def time_to_close_with_open_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_with_open(*_both(spark, root))


def approx_time_to_close_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_time_to_close_bounds(*_both(spark, root))
