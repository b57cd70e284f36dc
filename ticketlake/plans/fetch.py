"""The main load: bring a lasting store up to date from the paged source.

The store's marks become the source's filter, so only new and changed requests are fetched. The pages
land in the store's folder before anything is parsed: the source is asked once, and a task that is run
again reads what landed. A page that can't be fetched or parsed fails the load, which then publishes
nothing; the next call starts from the same marks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ticketlake.plans.loads import run_load, store_marks
from ticketlake.plans.pages import fetch_pages
from ticketlake.sources.csv_pages import page_records
from ticketlake.store import Snapshot, SnapshotStore

# Tasks that share the pages of a fetch unless the caller says otherwise.
DEFAULT_READERS = 8


def source_filter(
    max_created: dt.datetime | None, max_resolution: dt.datetime | None, window: tuple[dt.datetime, dt.datetime]
) -> str:
    """The source's filter text: requests at or past either mark, or created in ``window`` without marks.

    Times are cut to milliseconds, which can only let more rows through; the load filters them exactly.
    """

    def quoted(at: dt.datetime) -> str:
        return f"'{at.isoformat(timespec='milliseconds')}'"

    marks = {"resolution_action_updated_date": max_resolution, "created_date": max_created}
    terms = [f"{column} >= {quoted(mark)}" for column, mark in marks.items() if mark is not None]
    return " OR ".join(terms) or f"created_date between {quoted(window[0])} and {quoted(window[1])}"


def fetch_and_load(store: SnapshotStore, source: dict[str, str], window: tuple[dt.datetime, dt.datetime]) -> Snapshot:
    """Fetch what ``store`` lacks from the source, to its end, and commit it as one new version.

    ``source`` holds options of the paged source, such as ``url``, ``limit`` and ``readers``. ``window``
    bounds the creation times of a first load, when the store has no marks.
    """
    options = {"readers": str(DEFAULT_READERS), **source, "where": source_filter(*store_marks(store), window)}
    landed = f"{store.root}/pages/{uuid.uuid4().hex[:12]}"
    fetch_pages(store.spark, options).write.parquet(landed)
    records = page_records(store.spark.read.parquet(landed), strict=True)
    return run_load(store, records.withColumnRenamed("page_id", "page").withColumn("run_no", F.lit(None).cast("int")), window)
