"""Inputs that used to lose rows or fail: long fields, blank lines, folders of part files, odd names.
All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketlake.functions import parse_date_text
from ticketlake.operators.numbering import consecutive_index
from ticketlake.plans.demand import monthly_per_capita, populations
from ticketlake.plans.feed import load_counts_job, status_changes_job
from ticketlake.schema import SOURCE_COLUMNS
from ticketlake.sources.feed import conform_number

HEADER = ",".join(SOURCE_COLUMNS)


def _page(*first_fields: str) -> str:
    return "\n".join([HEADER, *(f + "," * (len(SOURCE_COLUMNS) - 1) if f else "" for f in first_fields)]) + "\n"


def _pages(spark, *bodies: str):
    rows = [(i, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, http_status int, body string").withColumn("fetched_at", F.current_timestamp())


def test_trailing_line_break_is_no_date_and_no_number(spark):
    row = spark.createDataFrame([("2025-01-01\n", "40.5\n")], "d string, n string")
    assert tuple(row.select(parse_date_text("d"), conform_number(F.col("n"))).first()) == (None, None)


def test_numbering_has_no_gaps(spark):
    keys = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("k")).coalesce(1)
    found = consecutive_index(keys, "k").agg(F.countDistinct("row_index"), F.min("row_index"), F.max("row_index")).first()
    assert tuple(found) == (100_000, 0, 99_999)


def test_borough_names_that_clash(spark):
    rows = [("2025-01-02", b) for b in ("BRONX", "Bronx", "St. George", "month", "month")]
    out = monthly_per_capita(spark.createDataFrame(rows, "created_date string, borough string"), populations(spark)).first()
    assert len(out) == 5 and sorted(out[1:])[1:] == [1.0, 1.0, 2.0] and min(out[1:]) > 0


def test_status_changes_add_up_to_replaced(spark, data_dir):
    root = f"{data_dir}/odd"
    assert status_changes_job(spark, root).agg(F.sum("changes")).first()[0] == load_counts_job(spark, root).first()["replaced"]
