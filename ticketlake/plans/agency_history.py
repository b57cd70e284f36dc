"""Agency names over time: each request under the name its agency had when the request was created.

The agency dimension holds current names only, so a rename relabels all earlier requests. Loads that are told
their day also keep the names they left behind, from which the days follow on which each name was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import parse_date_text
from ticketlake.operators.dimension import checked_broadcast, with_agency_name
from ticketlake.plans.feed import fetch_day, first_load_window, run_days
from ticketlake.plans.loads import adopt_dataset, names_after, run_load
from ticketlake.sources.tables import read_feed
from ticketlake.store import SnapshotStore, workspace, written


def name_periods(states: DataFrame) -> DataFrame:
    """The days on which each agency name was valid: agency, agency_name, valid_from and valid_until.

    ``states`` has every code's name after each load: agency, agency_name, version and since (the day of the
    load, null for the names before the first one). On any day the latest load of that day or earlier counts,
    and before a code's first load its first name does. ``valid_from`` is null for the first name,
    ``valid_until`` (the first day no longer included) for the present one.
    """
    in_order = Window.partitionBy("agency").orderBy("version")
    states = states.where(F.col("agency").isNotNull())
    next_since = F.min("since").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    # A load that a later one predates or replaces on the same day never shows.
    shown = states.withColumn("_next", next_since).where(F.col("_next").isNull() | F.col("since").isNull() | (F.col("since") < F.col("_next")))
    first = states.groupBy("agency").agg(F.min_by(F.struct("agency_name", "version", "since"), "version").alias("f"))
    first = first.where("f.since IS NOT NULL").select("agency", "f.agency_name", "f.version", F.lit(None).cast("date").alias("since"))
    by_day = Window.partitionBy("agency").orderBy(F.col("since").asc_nulls_first(), "version")
    names = shown.drop("_next").unionByName(first).withColumn("_place", F.row_number().over(by_day))
    names = names.withColumn("_before", F.lag("agency_name").over(by_day))
    changes = names.where((F.col("_place") == 1) | ~F.col("agency_name").eqNullSafe(F.col("_before")))
    return changes.select("agency", "agency_name", F.col("since").alias("valid_from"), F.lead("since").over(by_day).alias("valid_until"))


def requests_named_when_created(fact: DataFrame, periods: DataFrame, agencies: DataFrame) -> DataFrame:
    """Every stored request with its agency's name on the day it was created, and the current one.

    Requests without a readable creation date have no ``name_when_created``; unknown codes have neither name.
    """
    day = F.col("_created")
    periods = periods.select(F.col("agency").alias("_code"), F.col("agency_name").alias("name_when_created"), "valid_from", "valid_until")
    valid = (F.col("valid_from").isNull() | (day >= F.col("valid_from"))) & (F.col("valid_until").isNull() | (day < F.col("valid_until")))
    rows = fact.select("unique_key", "agency", "created_date", parse_date_text("created_date").cast("date").alias("_created"))
    named = rows.join(checked_broadcast(periods), (F.col("agency") == F.col("_code")) & day.isNotNull() & valid, "left")
    named = with_agency_name(named.drop("_code", "_created"), agencies)
    return named.select("unique_key", "agency", "created_date", "name_when_created", F.col("agency_name").alias("current_name"))


def requests_named_when_created_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every fetched run in order, keep the names' periods as a table and name the stored requests by it."""
    store, feed = SnapshotStore(spark, workspace(spark, "agency-history")), read_feed(spark, root)
    adopt_dataset(spark, store, root)
    for run_no, day in run_days(feed).items():
        run_load(store, feed.where(F.col("run_no") == run_no), first_load_window(fetch_day(feed, run_no)), day=day)
    known = "agency_names" in store.current().tables
    states = store.read("agency_names") if known else names_after(store.read("agencies"), 0, None)
    return requests_named_when_created(store.read("fact"), written(name_periods(states), "agency-name-periods"), store.read("agencies"))
