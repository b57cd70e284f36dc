"""Monthly trends: sketched percentiles against all sorted values, level shifts against every division."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from ticketlake.operators.level_shifts import CUT_COST, best_stretches
from ticketlake.plans.durations import request_durations
from ticketlake.plans.level_shifts import borough_level_shifts, borough_level_shifts_job
from ticketlake.plans.trends import time_to_close_trend_job
from ticketlake.schema import FACT_SCHEMA
from ticketlake.sources.tables import read_agencies, read_store


def _month(text: str) -> int:
    return int(text[:4]) * 12 + int(text[5:7])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_trend_lies_within_one_percent_of_the_ranks(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    names = {r["agency"]: r["agency_name"] for r in read_agencies(spark, root).collect()}
    days = defaultdict(lambda: defaultdict(list))
    for r in request_durations(read_store(spark, root)).collect():
        if r["days_to_close"] >= 0 and names.get(r["agency"]) is not None:
            days[names[r["agency"]]][_month(r["closed"].isoformat())].append(r["days_to_close"])
    found = time_to_close_trend_job(spark, root).collect()
    assert len(found) == len({(r["agency_name"], r["month"]) for r in found}) == sum(len(months) for months in days.values())
    for r in found:
        month = _month(r["month"])
        assert month in days[r["agency_name"]]
        v = sorted(d for m, some in days[r["agency_name"]].items() if month - 12 <= m <= month for d in some)
        assert r["count"] == len(v)
        for share, got in ((0.5, r["median_days"]), (0.95, r["p95_days"])):
            low, high = math.floor((share - 0.01) * len(v)), math.ceil((share + 0.01) * len(v)) + 1
            assert v[max(1, low) - 1] <= got <= v[min(len(v), high) - 1]


def _cost(x, w, begins) -> float:
    total = CUT_COST * (len(begins) - 1)
    for a, b in zip(begins, [*begins[1:], len(x)]):
        total += float(np.sum(w[a:b] * (x[a:b] - np.average(x[a:b], weights=w[a:b])) ** 2))
    return total


def test_stretches_are_the_cheapest_of_all_divisions():
    r = np.random.default_rng(3)
    for n in range(1, 10):
        x, w = r.choice([0.0, 1.0, 1.5, 3.0], n) + r.normal(0, 0.2, n), r.integers(1, 32, n).astype(float)
        every = ((0, *cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k))
        assert _cost(x, w, best_stretches(x, w)) == pytest.approx(min(_cost(x, w, d) for d in every), abs=1e-9)


def test_planted_shift_is_found_and_steady_series_give_none(spark):
    # Made-up requests for the test: one borough triples in March 2024, one is steady, one falls silent.
    rows = []
    for month, day in itertools.product(range(1, 7), range(1, 29)):
        created = f"2024-{month:02d}-{day:02d}T08:00:00.000"
        per_day = {"RISES": 9 if month >= 3 else 3, "STEADY": 4, "ENDS": 5 if month <= 2 else 0, "Unspecified": 2}
        rows += [{"borough": b, "created_date": created} for b, n in per_day.items() for _ in range(n)]
    rows += [{"borough": "STEADY", "created_date": "junk"}, {"borough": None, "created_date": "2031-01-01"}]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    found = defaultdict(list)
    for r in sorted(borough_level_shifts(fact).collect()):
        found[r["borough"]].append((r["from_month"], r["to_month"], r["requests"], r["change"] and round(r["change"], 1)))
    assert found == {
        "RISES": [("2024-01", "2024-02", 168, None), ("2024-03", "2024-06", 1008, pytest.approx(3.0, abs=0.2))],
        "STEADY": [("2024-01", "2024-06", 672, None)],
        "ENDS": [("2024-01", "2024-02", 280, None), ("2024-03", "2024-06", 0, 0.0)],
    }
    assert borough_level_shifts(fact.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_stretches_cover_the_history(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    series = defaultdict(list)
    for r in sorted(borough_level_shifts_job(spark, root).collect()):
        series[r["borough"]].append(r)
    assert len({(s[0]["from_month"], s[-1]["to_month"]) for s in series.values()}) == 1
    for stretches in series.values():
        assert all(_month(b["from_month"]) == _month(a["to_month"]) + 1 for a, b in zip(stretches, stretches[1:]))
