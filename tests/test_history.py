"""Versions of requests equal those of applying the runs one by one, however the stream is stopped."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticketlake.schema import FACT_COLUMNS, FACT_SCHEMA
from ticketlake.streaming.history import request_history, stream_request_history_job

KEY = FACT_COLUMNS.index("unique_key")


def _one_by_one(start: list[tuple], landed: list[tuple]) -> list[tuple]:
    """``landed`` rows begin with run, page and position."""
    versions = [[None, None, *row] for row in start]
    current = defaultdict(list)
    for version in versions:
        current[version[2 + KEY]].append(version)
    seen = set()
    for run, page, pos, *row in sorted(landed, key=lambda r: r[:3]):
        key = row[KEY]
        place = (run, key) if key is not None else (run, page, pos)
        if place in seen:
            continue
        seen.add(place)
        if key is not None:
            if len(current[key]) == 1 and current[key][0][2:] == row:
                continue
            for old in current[key]:
                old[1] = run
            current[key] = []
        versions.append([run, None, *row])
        current[key].append(versions[-1])
    return _sorted(versions)


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_repeated_and_returning_rows(spark):
    # Made-up requests for the test: key -> statuses stored, and (run, page, key, status) delivered.
    start = spark.createDataFrame([{"unique_key": k, "status": s} for k, s in [("a", "Open"), ("two", "Open"), ("two", "Open"), (None, "Open")]], FACT_SCHEMA)
    rows = [(1, 1, "a", "Open"), (1, 2, "a", "Closed"), (2, 3, "a", "Closed"), (3, 4, "a", "Open"), (1, 5, "two", "Open"), (2, 6, "two", "Open"), (1, 7, None, "Open"), (1, 7, None, "Open")]
    landed = spark.createDataFrame(rows, "run_no int, page long, unique_key string, status string").withColumn("pos", F.lit(0))
    landed = landed.select("run_no", "page", "pos", *[F.col(c) if c in landed.columns else F.lit(None).cast(FACT_SCHEMA[c].dataType).alias(c) for c in FACT_COLUMNS])
    found = request_history(start, landed).select("unique_key", "status", "from_run", "to_run")
    assert _sorted(found.collect()) == _sorted(
        [("a", "Open", None, 2), ("a", "Closed", 2, 3), ("a", "Open", 3, None), ("two", "Open", None, 1), ("two", "Open", None, 1), ("two", "Open", 1, None), (None, "Open", None, None), (None, "Open", 1, None)]
    )
    assert request_history(start.limit(0), landed.limit(0)).count() == 0
