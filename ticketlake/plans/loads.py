"""Loads: a run of fetched rows becomes a new committed version of the fact, dimension and totals.

One load: read the current version; take the high-water marks (two values) to the driver; conform
and filter the run's rows by the marks (or by the first-load window on an empty store); keep the
first arrival per key and write that staging table once, so the source is never read twice; merge
staging into the fact table by key; upsert the agency dimension; rebuild the per-agency totals from
the written fact table; then commit all of them with one record. A failure at any step leaves the
previous version current, and a rerun starts a new attempt from the beginning.

The fact table is clustered by key in many files. A load looks for the staged keys in the key column,
only where the files' statistics allow them, and writes anew just the files that hold one, without the
replaced rows and together with the staged ones. All other files belong to the new version as they
are. The per-agency totals move by the replaced and added rows, and each version keeps the marks of
every file, so neither needs a pass over the untouched files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import calendar_month_window, ntz_literal
from ticketlake.operators.dimension import checked_broadcast, with_agency_name
from ticketlake.operators.upsert import BROADCAST_BATCH_KEYS, upsert_agencies, upsert_by_key
from ticketlake.plans import audits, demand, durations
from ticketlake.plans.audits import agency_totals
from ticketlake.plans.feed import DEFAULT_RUN, fetch_day, first_load_window, mark_condition, stage
from ticketlake.plans.lookups import high_water_marks, mark_columns
from ticketlake.schema import AGENCY_SCHEMA, FACT_COLUMNS, FACT_SCHEMA
from ticketlake.sources.csv_pages import page_records, quarantine
from ticketlake.sources.feed import conform_feed
from ticketlake.sources.tables import read_feed, read_pages
from ticketlake.store import Snapshot, SnapshotStore, workspace

# Steps of a load in order; ``stop_before`` names one to interrupt a load there.
LOAD_STEPS = ("staging", "fact", "agencies", "totals", "commit")


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on request before one of its steps."""


def _checkpoint(step: str, stop_before: str | None) -> None:
    if stop_before == step:
        raise LoadInterrupted(f"load stopped before {step}")


def _prior_tables(store: SnapshotStore, snap: Snapshot | None) -> tuple[DataFrame, DataFrame]:
    spark = store.spark
    if snap is None:
        return spark.createDataFrame([], FACT_SCHEMA), spark.createDataFrame([], AGENCY_SCHEMA)
    return store.read("fact", snap), store.read("agencies", snap)


def store_marks(store: SnapshotStore) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The latest created and resolution-update times of the stored requests; None where there are none.

    Each version keeps the marks of every fact file, so they come from that small table, not from the files.
    """
    snap = store.current()
    if snap is None:
        return None, None
    if "file_marks" in snap.tables:
        return tuple(combined_marks(store.read("file_marks", snap)).first())
    return tuple(high_water_marks(store.read("fact", snap)).first())


def run_load(
    store: SnapshotStore,
    run_feed: DataFrame,
    window: tuple[dt.datetime, dt.datetime],
    stop_before: str | None = None,
    use_marks: bool = True,
    day: dt.date | None = None,
) -> Snapshot:
    """Load one run's raw fetched rows into ``store`` and commit a new version.

    ``window`` is the first-load window, used when the store has no marks. With ``use_marks``
    off, every row of the run is merged (the marks are not applied). With ``day``, the day of the
    fetch, the names that agencies have after it are kept in the table ``agency_names``.
    """
    spark = store.spark
    snap = store.current()
    fact, agencies = _prior_tables(store, snap)

    fetched = Observation("fetched")
    rows = conform_feed(run_feed).observe(fetched, F.count(F.lit(1)).alias("fetched"))
    if use_marks:
        # The two marks are the only values of the fact table the filter needs.
        max_created, max_resolution = store_marks(store)
        cond = mark_condition(ntz_literal(max_created), ntz_literal(max_resolution), window)
    else:
        cond = F.lit(True)
    attempt = store.begin()

    _checkpoint("staging", stop_before)
    staging_path = store.write(attempt, "staging", stage(rows, cond, window))
    staged = spark.read.parquet(staging_path)

    _checkpoint("fact", stop_before)
    keys = staged.select("unique_key").where(F.col("unique_key").isNotNull())
    touched = files_holding_keys(fact, keys) if snap else []
    in_touched = F.col("_metadata.file_path").isin(touched)
    rewritten = fact.where(in_touched) if touched else spark.createDataFrame([], FACT_SCHEMA)
    merged = upsert_by_key(rewritten, staged.select(*FACT_COLUMNS))
    # Rows without a key are told apart by their dates, so that many of them don't end up in one file.
    clustered = merged.repartitionByRange("unique_key", "created_date").sortWithinPartitions("unique_key")
    new_part = store.write(attempt, "fact", clustered)
    fact_parts = [*(snap.tables["fact"] if snap else []), new_part]

    _checkpoint("agencies", stop_before)
    agencies_path = store.write(attempt, "agencies", upsert_agencies(agencies, staged))

    _checkpoint("totals", stop_before)
    new_agencies = spark.read.parquet(agencies_path)
    if snap is None:
        totals = agency_totals(spark.read.parquet(new_part), new_agencies)
    else:
        # Totals move by the rows this load replaced and added; untouched files are not read.
        previous = store.read("totals", snap) if "totals" in snap.tables else agency_totals(fact, agencies)
        totals = updated_totals(previous, rewritten.join(keys, "unique_key", "left_semi"), staged, new_agencies)
    totals_path = store.write(attempt, "totals", totals)

    marks = file_marks(spark.read.parquet(new_part))
    if snap is not None:
        known = store.read("file_marks", snap) if "file_marks" in snap.tables else file_marks(fact)
        marks = marks.unionByName(known.where(~F.col("file").isin(touched)) if touched else known)
    marks_path = store.write(attempt, "file_marks", marks.coalesce(1))

    _checkpoint("commit", stop_before)
    counts = {"fetched": int(fetched.get["fetched"]), "fact_files_rewritten": len(touched)}
    tables = {
        "fact": fact_parts,
        "agencies": agencies_path,
        "totals": totals_path,
        "staging": staging_path,
        "file_marks": marks_path,
    }
    if day is not None:
        names, kept = names_after(new_agencies, attempt.version, day), snap.tables.get("agency_names", []) if snap else []
        if snap is not None and not kept:
            names = names.unionByName(names_after(agencies, snap.version, None))
        tables["agency_names"] = [*kept, store.write(attempt, "agency_names", names.coalesce(1))]
    elif snap is not None and "agency_names" in snap.tables:
        tables["agency_names"] = snap.tables["agency_names"]
    replaced_files = {"fact": [*(snap.replaced.get("fact", []) if snap else []), *touched]}
    return store.commit(attempt, tables, counts, replaced_files)


def names_after(agencies: DataFrame, version: int, day: dt.date | None) -> DataFrame:
    """The names of a version's agencies with the version and the day since which they hold (None: always)."""
    return agencies.select("agency", "agency_name", F.lit(version).cast("long").alias("version"), F.lit(day).cast("date").alias("since"))


def file_marks(fact: DataFrame) -> DataFrame:
    """High-water marks of each file of the fact table: (file, max_created, max_resolution)."""
    return fact.groupBy(F.col("_metadata.file_path").alias("file")).agg(*mark_columns())


def combined_marks(marks: DataFrame) -> DataFrame:
    """The table-wide marks from those of its files (a maximum of maxima)."""
    return marks.agg(F.max("max_created").alias("max_created"), F.max("max_resolution").alias("max_resolution"))


def updated_totals(previous: DataFrame, replaced: DataFrame, added: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per-code totals after a merge: the previous totals, minus the replaced rows, plus the added rows.

    Names come from the new dimension, so a rename relabels every code's total; codes whose count
    reaches zero disappear, as they would from a recount.
    """
    changes = (
        previous.select("agency", F.col("total_count_by_agency").cast("long").alias("n"))
        .unionByName(replaced.groupBy("agency").agg((-F.count(F.lit(1))).alias("n")))
        .unionByName(added.groupBy("agency").agg(F.count(F.lit(1)).alias("n")))
    )
    counts = changes.groupBy("agency").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    named = with_agency_name(counts, agencies)
    return named.select("agency", "agency_name", F.col("n").cast("double").alias("total_count_by_agency"))


def files_holding_keys(fact: DataFrame, keys: DataFrame) -> list[str]:
    """The files of ``fact`` that hold at least one of ``keys`` (a ``unique_key`` column without nulls).

    Only the key column is scanned, and only where the files' statistics allow a key between the least and
    the greatest one. The answer is one small row for each such file.
    """
    least, greatest = keys.agg(F.min("unique_key"), F.max("unique_key")).first()
    if least is None:
        return []
    wanted = checked_broadcast(keys.distinct(), BROADCAST_BATCH_KEYS)
    near = fact.where(F.col("unique_key").between(least, greatest)).select("unique_key", F.col("_metadata.file_path").alias("_file"))
    return sorted(r["_file"] for r in near.join(wanted, "unique_key", "left_semi").select("_file").distinct().collect())


def adopt_dataset(spark: SparkSession, store: SnapshotStore, root: str) -> Snapshot:
    """Make a dataset folder's request_store and agency_dim the store's first version, without copying."""
    fact_path = f"{root.rstrip('/')}/request_store.parquet"
    agencies_path = f"{root.rstrip('/')}/agency_dim.parquet"
    attempt = store.begin()
    totals = agency_totals(spark.read.parquet(fact_path), spark.read.parquet(agencies_path))
    totals_path = store.write(attempt, "totals", totals)
    # Marks by file are left to the first load, which takes the marks from the table itself.
    return store.commit(attempt, {"fact": fact_path, "agencies": agencies_path, "totals": totals_path})


def _run_feed(spark: SparkSession, root: str, run_no: int) -> DataFrame:
    return read_feed(spark, root).where(F.col("run_no") == F.lit(run_no))


def _window(spark: SparkSession, root: str, run_no: int, as_of: dt.date | None, calendar: bool = False):
    day = as_of or fetch_day(read_feed(spark, root), run_no)
    return calendar_month_window(day, 13) if calendar else first_load_window(day)


def incremental_load_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN) -> DataFrame:
    """Later load of one run over the dataset's store; returns the committed fact table."""
    store = SnapshotStore(spark, workspace(spark, "incremental-load"))
    adopt_dataset(spark, store, root)
    run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, None))
    return store.read("fact")


def load_landed_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all valid landed pages into the dataset's store as one batch; returns the committed fact table.

    Invalid pages are written to a quarantine table with their reason and don't end the read.
    """
    store = SnapshotStore(spark, workspace(spark, "landed-pages"))
    adopt_dataset(spark, store, root)
    pages = read_pages(spark, root)
    quarantine(pages).write.mode("errorifexists").parquet(workspace(spark, "page-quarantine"))
    rows = page_records(pages).withColumnRenamed("page_id", "page").withColumn("run_no", F.lit(DEFAULT_RUN))
    latest = pages.agg(F.max("fetched_at")).first()[0]
    run_load(store, rows, first_load_window(latest.date() if latest else dt.date.today()))
    return store.read("fact")


def upsert_requests_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN) -> DataFrame:
    """Merge one run into the dataset's fact table by key without the mark filter; commits a new version."""
    store = SnapshotStore(spark, workspace(spark, "upsert-requests"))
    adopt_dataset(spark, store, root)
    run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, None), use_marks=False)
    return store.read("fact")


def upsert_agencies_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN) -> DataFrame:
    """The agency dimension committed by one run's load over the dataset's store."""
    store = SnapshotStore(spark, workspace(spark, "upsert-agencies"))
    adopt_dataset(spark, store, root)
    run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, None))
    return store.read("agencies")


def rebuild_agency_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-agency totals of the dataset's fact table, written as the store's totals table."""
    store = SnapshotStore(spark, workspace(spark, "agency-totals"))
    adopt_dataset(spark, store, root)
    return store.read("totals")


def bootstrap_load_job(
    spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None
) -> DataFrame:
    """First load of one run into an empty store (390-day window); returns the committed fact table."""
    store = SnapshotStore(spark, workspace(spark, "bootstrap-load"))
    run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, as_of))
    return store.read("fact")


def calendar_month_window_load_job(
    spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None
) -> DataFrame:
    """First load whose window is thirteen calendar months ending with the as-of month."""
    store = SnapshotStore(spark, workspace(spark, "calendar-load"))
    run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, as_of, calendar=True))
    return store.read("fact")


def replay_feed_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every fetched run in order, each filtered by the marks the previous one left."""
    store = SnapshotStore(spark, workspace(spark, "replay"))
    adopt_dataset(spark, store, root)
    runs = [r[0] for r in read_feed(spark, root).select("run_no").distinct().orderBy("run_no").collect()]
    for run_no in runs:
        run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, None))
    return store.read("fact")


def load_restart_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, stop_before: str = "commit") -> DataFrame:
    """Stop a load before ``stop_before``, run it again from the start, and return the committed fact.

    The stopped attempt's tables are never referenced; until the rerun commits, readers keep the
    prior version.
    """
    store = SnapshotStore(spark, workspace(spark, "restart"))
    prior = adopt_dataset(spark, store, root)
    window = _window(spark, root, run_no, None)
    try:
        run_load(store, _run_feed(spark, root, run_no), window, stop_before=stop_before)
    except LoadInterrupted:
        pass
    if store.current(refresh=True).version != prior.version:
        raise RuntimeError("an interrupted load became visible")
    run_load(store, _run_feed(spark, root, run_no), window)
    return store.read("fact")


# Reports written after a load, each computed from one committed version's fact and dimension.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, SparkSession], DataFrame]] = {
    "resolution_audit": lambda fact, dim, spark: audits.resolution_audit(fact, dim),
    "closed_date_audit": lambda fact, dim, spark: audits.closed_date_audit(fact, dim),
    "backlog_by_status": lambda fact, dim, spark: audits.backlog_by_status(fact, dim),
    "time_to_close": lambda fact, dim, spark: durations.time_to_close(fact, dim),
    "monthly_per_capita": lambda fact, dim, spark: demand.monthly_per_capita(fact, demand.populations(spark)),
}


def write_reports(store: SnapshotStore, snap: Snapshot) -> dict[str, str]:
    """Compute the five reports on one committed version and write them beside it.

    The reports are independent Spark jobs over the same version, so they are submitted
    together from a few driver threads and share the cluster.
    """
    spark = store.spark
    fact, dim = store.read("fact", snap), store.read("agencies", snap)
    folder = snap.folder() + "/reports"
    paths = {name: f"{folder}/{name}" for name in REPORTS}

    def write(name: str) -> None:
        REPORTS[name](fact, dim, spark).write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        for done in [pool.submit(write, name) for name in REPORTS]:
            done.result()
    return paths


def load_and_report_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN) -> DataFrame:
    """Load run 1 over the dataset's store, commit, write the five reports; return the backlog report."""
    store = SnapshotStore(spark, workspace(spark, "load-and-report"))
    adopt_dataset(spark, store, root)
    snap = run_load(store, _run_feed(spark, root, run_no), _window(spark, root, run_no, None))
    paths = write_reports(store, snap)
    return spark.read.parquet(paths["backlog_by_status"])
