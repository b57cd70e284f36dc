"""Boroughs by location equal those of comparing every request with every other."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.operators.nearest import _first_level, _within_reach, nearest_points
from ticketlake.plans.borough_locations import borough_from_location
from ticketlake.sources.tables import read_store

COLUMNS = ("unique_key", "borough", "x_coordinate_state_plane", "y_coordinate_state_plane")


def _expected(rows: list[tuple]) -> tuple[list, list]:
    at = [(k, b, int(x), int(y)) for k, b, x, y in rows if all(v is not None and re.fullmatch("-?[0-9]{1,9}", v) for v in (x, y))]
    known = [r for r in at if r[1] not in (None, "Unspecified")]
    places = np.array([r[2:] for r in known], dtype=np.int64).reshape(-1, 2)

    def nearest(x: int, y: int, leave_out: int | None = None):
        square = ((places - (x, y)) ** 2).sum(axis=1)
        if leave_out is not None:
            square[leave_out] = np.iinfo(np.int64).max
        if len(square) <= (leave_out is not None):
            return None, None
        votes = Counter(known[i][1] for i in np.flatnonzero(square == square.min()))
        return min(votes, key=lambda b: (-votes[b], b)), math.sqrt(int(square.min()))

    found = [(k, b, *nearest(x, y)) for k, b, x, y in at if b in (None, "Unspecified")]
    right = Counter(r[1] for i, r in enumerate(known) if nearest(r[2], r[3], i)[0] == r[1])
    return found, [(b, n, right[b]) for b, n in Counter(r[1] for r in known).items()]


def _check(fact) -> int:
    found, accuracy = borough_from_location(fact)
    want, want_accuracy = _expected([tuple(r) for r in fact.select(*COLUMNS).collect()])
    order = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert order(found.collect()) == order(want)
    assert order(accuracy.collect()) == order(want_accuracy)
    return len(want)


def _fact(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def test_random_places(spark):
    r = random.Random(8)
    # Made-up places for the test: a crowded corner with many ties, a few far away, and texts that are no place.
    def place():
        reach = r.choice([6, 6, 40, 999_999_999])
        return str(r.randint(-reach, reach)), str(r.randint(-reach, reach))
    rows = [(str(n), r.choice(["A", "B", "C", "b", None, "Unspecified"]), *place()) for n in range(900)]
    rows += [("hot", None, "3", "3")] * 50 + [("x", None, "1.5", "2"), ("y", "A", None, "2"), ("z", None, "1234567890", "2"), ("w", None, "007", " 2")]
    assert _check(_fact(spark, rows)) > 300


def test_few_known_boroughs(spark):
    lost = ("1", None, "5", "5")
    assert _check(_fact(spark, [lost, lost])) == 2
    assert _check(_fact(spark, [lost, ("2", "A", "-7", "0")])) == 1
    assert _check(_fact(spark, [lost, ("2", "A", "5", "5"), ("3", "B", "5", "5")])) == 1
    assert _check(_fact(spark, [])) == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.001", "sf0.01"])
def test_stored_requests(spark, data_dir, dataset):
    _check(read_store(spark, f"{data_dir}/{dataset}"))


def test_the_search_begins_with_small_cells(spark):
    # Made-up places for the test: one at every tenth coordinate, so cells of 32 x 32 hold about ten and those of 16 x 16 about three.
    points = spark.range(64 * 64).selectExpr("id % 64 * 10 as x", "id div 64 * 10 as y")
    assert _first_level(points, 10) == 5
    near = points.withColumns({"elsewhere": F.lit(True), "known": F.lit(100).cast("long")})
    cells = _within_reach(near, 5)
    assert near.count() < cells.count() < 3 * near.count()
    found = nearest_points(points.withColumn("elsewhere", F.lit(True)), points)
    assert found.agg(F.count("*"), F.min("square_distance"), F.max("square_distance")).first() == (4 * 64 * 63, 100, 100)
