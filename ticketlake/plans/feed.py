"""Jobs over the fetched feed: conforming, de-duplication, mark and window filters, merges, counts.

A load run is one pass of the paged source; its rows carry (page, pos) in arrival order, and a page
landed twice repeats its rows exactly. Marks come from the stored requests and enter the filters as
scalar subqueries, so the fact table is reduced to two values before it meets the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import day_window, ntz_literal, parse_date_text
from ticketlake.operators.dedup import distinct_positions, first_arrival
from ticketlake.operators.upsert import chosen_agency_names, upsert_by_key
from ticketlake.plans.lookups import high_water_marks
from ticketlake.schema import FIRST_LOAD_WINDOW_DAYS, SOURCE_COLUMNS
from ticketlake.sources.feed import conform_feed
from ticketlake.sources.tables import read_agencies, read_feed, read_store
from ticketlake.store import workspace

# Load run that the single-run jobs use unless told otherwise.
DEFAULT_RUN = 1


def run_rows(feed: DataFrame, run_no: int | None) -> DataFrame:
    """Conformed rows of one run (all runs for None), repeated landings kept."""
    if run_no is not None:
        feed = feed.where(F.col("run_no") == F.lit(run_no))
    return conform_feed(feed)


def fetch_day(feed: DataFrame, run_no: int) -> dt.date:
    """The day a run was fetched (its latest ``fetched_at``): the default end of a first-load window."""
    latest = feed.where(F.col("run_no") == F.lit(run_no)).agg(F.max("fetched_at")).first()[0]
    return latest.date() if latest is not None else dt.date.today()


def run_days(feed: DataFrame) -> dict[int, dt.date]:
    """The first day of each run's fetches, in the order of the runs."""
    days = feed.groupBy("run_no").agg(F.min("fetched_at").cast("date")).orderBy("run_no").collect()
    return dict(map(tuple, days))


def in_window(created_text: Column, window: tuple[dt.datetime, dt.datetime]) -> Column:
    """Parsed created time within the inclusive window; unparseable text never qualifies."""
    lo, hi = window
    created = parse_date_text(created_text)
    return created.isNotNull() & (created >= ntz_literal(lo)) & (created <= ntz_literal(hi))


def first_load_window(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """From 00:00:00 390 days before ``as_of`` to 23:59:59 on ``as_of``."""
    return day_window(as_of, FIRST_LOAD_WINDOW_DAYS)


def mark_filter(marks: DataFrame, window: tuple[dt.datetime, dt.datetime]) -> Column:
    """Rows at or past either high-water mark; a NULL mark drops its term; no marks: the window.

    ``marks`` is a one-row (max_created, max_resolution) DataFrame; both marks come from one scalar
    subquery, so the fact table is read once for them.
    """
    both = marks.select(F.struct("max_created", "max_resolution").alias("m")).scalar()
    return mark_condition(both["max_created"], both["max_resolution"], window)


def mark_condition(mc: Column, mr: Column, window: tuple[dt.datetime, dt.datetime]) -> Column:
    """The mark filter for given mark values (literals or scalar subqueries)."""
    created = parse_date_text("created_date")
    resolved = parse_date_text("resolution_action_updated_date")
    by_marks = (mr.isNotNull() & (resolved >= mr)) | (mc.isNotNull() & (created >= mc))
    no_marks = mc.isNull() & mr.isNull()
    return F.coalesce(by_marks, F.lit(False)) | (no_marks & in_window(F.col("created_date"), window))


def stage(rows: DataFrame, marks: DataFrame | Column, window: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Staging rows: conformed rows passing the marks, first arrival per key, page and pos kept.

    ``marks`` is a one-row marks DataFrame or an already built filter condition.
    """
    cond = marks if isinstance(marks, Column) else mark_filter(marks, window)
    kept = rows.where(cond).select("page", "pos", *SOURCE_COLUMNS)
    return first_arrival(kept)


def dedup_first_wins(rows: DataFrame) -> DataFrame:
    """First fetched row per non-NULL key across pages, every NULL-key row; page, pos and 41 columns."""
    return first_arrival(rows.select("page", "pos", *SOURCE_COLUMNS))


def feed_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Keys fetched at two or more positions within a run, where the first copy sits, and whether copies differ."""
    content = F.struct(*[F.col(c) for c in SOURCE_COLUMNS])
    per_pos = (
        rows.where(F.col("unique_key").isNotNull())
        .groupBy("run_no", "unique_key", "page", "pos")
        .agg(F.min(content).alias("lo"), F.max(content).alias("hi"))
    )
    per_key = per_pos.groupBy("run_no", "unique_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("page", "pos")).alias("first"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        "run_no",
        "unique_key",
        "copies",
        F.col("first.page").alias("first_page"),
        F.col("first.pos").alias("first_pos"),
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"),
    )


def fetched_row_count(feed: DataFrame) -> DataFrame:
    """Per run: rows fetched (repeats included), distinct positions and distinct pages."""
    per_pos = feed.groupBy("run_no", "page", "pos").agg(F.count(F.lit(1)).alias("n"))
    return per_pos.groupBy("run_no").agg(
        F.sum("n").alias("fetched"),
        F.count(F.lit(1)).alias("distinct_positions"),
        F.count_distinct("page").alias("pages"),
    )


def distinct_agencies(rows: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs in the fetched rows, NULL a value, with positions holding each."""
    per_pos = rows.select("agency", "agency_name", "page", "pos").distinct()
    return per_pos.groupBy("agency", "agency_name").agg(F.count(F.lit(1)).alias("rows"))


def bootstrap_window_rows(rows: DataFrame, window: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Rows (positions counted once) whose parsed created time lies in the first-load window."""
    kept = rows.where(in_window(F.col("created_date"), window))
    return distinct_positions(kept.select("page", "pos", "unique_key", "created_date"))


def incremental_window_rows(rows: DataFrame, marks: DataFrame, window: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Rows (positions counted once) at or past the store's marks, without de-duplication by key."""
    kept = rows.where(mark_filter(marks, window))
    return distinct_positions(kept.select("page", "pos", "unique_key", "created_date", "resolution_action_updated_date"))


def upsert_requests(store: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge a run into the fact table without the mark filter; the batch row replaces the stored row whole."""
    return upsert_by_key(store, dedup_first_wins(rows))


def load_counts(
    feed_run: DataFrame, rows: DataFrame, store: DataFrame, marks: DataFrame, window, run_no: int
) -> DataFrame:
    """One row of counts for a run: fetched, kept by the marks, staged, inserted and replaced."""
    kept = rows.where(mark_filter(marks, window)).select("page", "pos").distinct()
    staged = stage(rows, marks, window).select("unique_key")
    stored_keys = store.select(F.col("unique_key").alias("_stored")).where(F.col("_stored").isNotNull()).distinct()
    flagged = staged.join(stored_keys, staged["unique_key"] == stored_keys["_stored"], "left")
    staged_counts = flagged.agg(
        F.struct(
            F.count(F.lit(1)).alias("staged"), F.count_if(F.col("_stored").isNotNull()).alias("replaced")
        ).alias("s")
    ).scalar()
    return feed_run.agg(F.count(F.lit(1)).alias("fetched")).select(
        F.lit(run_no).cast("int").alias("run_no"),
        "fetched",
        kept.agg(F.count(F.lit(1))).scalar().alias("kept"),
        staged_counts["staged"].alias("staged"),
        (staged_counts["staged"] - staged_counts["replaced"]).alias("inserted"),
        staged_counts["replaced"].alias("replaced"),
    )


def status_changes(staged: DataFrame, store: DataFrame) -> DataFrame:
    """Counts of (stored status, staged status) pairs over staged rows whose key is stored.

    Each staged row counts once. Where stored copies of a key disagree, the first status in text order
    stands for them, NULL only if none has one.
    """
    stored = store.where(F.col("unique_key").isNotNull())
    old = stored.groupBy("unique_key").agg(F.min("status").alias("old_status"))
    new = staged.select("unique_key", F.col("status").alias("new_status")).where(F.col("unique_key").isNotNull())
    return new.join(old, "unique_key").groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("changes"))


def agency_renames(staged: DataFrame, agencies: DataFrame) -> DataFrame:
    """Codes whose chosen name differs from the dimension's (NULL differs from text), or that are new."""
    chosen = chosen_agency_names(staged).select("agency", F.col("agency_name").alias("new_name"))
    dim = agencies.select("agency", F.col("agency_name").alias("old_name"), F.lit(True).alias("_known"))
    joined = chosen.join(dim, "agency", "left")
    is_new = F.col("_known").isNull()
    return joined.where(is_new | ~F.col("old_name").eqNullSafe(F.col("new_name"))).select(
        "agency", "old_name", "new_name", is_new.alias("is_new")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a dataset folder.


def _run_inputs(spark: SparkSession, root: str, run_no: int):
    feed = read_feed(spark, root)
    return feed, run_rows(feed, run_no)


def _marks_and_window(spark: SparkSession, root: str, feed: DataFrame, run_no: int, as_of: dt.date | None):
    store = read_store(spark, root)
    return store, high_water_marks(store), first_load_window(as_of or fetch_day(feed, run_no))


def conform_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_feed(read_feed(spark, root))


def dedup_first_wins_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN) -> DataFrame:
    return dedup_first_wins(_run_inputs(spark, root, run_no)[1])


def feed_duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_duplicate_keys(conform_feed(read_feed(spark, root)))


def fetched_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    return fetched_row_count(read_feed(spark, root))


def distinct_agencies_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_agencies(conform_feed(read_feed(spark, root)))


def bootstrap_window_rows_job(
    spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None
) -> DataFrame:
    feed, rows = _run_inputs(spark, root, run_no)
    return bootstrap_window_rows(rows, first_load_window(as_of or fetch_day(feed, run_no)))


def incremental_window_rows_job(
    spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None
) -> DataFrame:
    feed, rows = _run_inputs(spark, root, run_no)
    _, marks, window = _marks_and_window(spark, root, feed, run_no, as_of)
    return incremental_window_rows(rows, marks, window)


def stage_batch_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None) -> DataFrame:
    """The staging table of one run, written to a fresh folder and read back from it."""
    feed, rows = _run_inputs(spark, root, run_no)
    _, marks, window = _marks_and_window(spark, root, feed, run_no, as_of)
    path = f"{workspace(spark, 'staging')}/staging"
    stage(rows, marks, window).write.parquet(path)
    return spark.read.parquet(path)


def _staged(spark: SparkSession, root: str, run_no: int, as_of: dt.date | None) -> DataFrame:
    feed, rows = _run_inputs(spark, root, run_no)
    _, marks, window = _marks_and_window(spark, root, feed, run_no, as_of)
    return stage(rows, marks, window)


def load_counts_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None) -> DataFrame:
    feed, rows = _run_inputs(spark, root, run_no)
    store, marks, window = _marks_and_window(spark, root, feed, run_no, as_of)
    feed_run = feed.where(F.col("run_no") == F.lit(run_no))
    return load_counts(feed_run, rows, store, marks, window, run_no)


def status_changes_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None) -> DataFrame:
    return status_changes(_staged(spark, root, run_no, as_of), read_store(spark, root))


def agency_renames_job(spark: SparkSession, root: str, run_no: int = DEFAULT_RUN, as_of: dt.date | None = None) -> DataFrame:
    return agency_renames(_staged(spark, root, run_no, as_of), read_agencies(spark, root))

