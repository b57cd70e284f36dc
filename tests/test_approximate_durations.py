"""Approximate time-to-close reports stay within their stated rank errors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from ticketlake.plans.durations import approx_time_to_close_bounds_job, approx_time_to_close_job, close_candidates
from ticketlake.sources.tables import read_agencies, read_store


@pytest.fixture(scope="module")
def candidates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return sorted((r["days"], r["agency_name"]) for r in close_candidates(read_store(spark, root), read_agencies(spark, root)).collect())


def test_bounds_lie_between_the_allowed_ranks(spark, data_dir, candidates):
    groups = defaultdict(list)
    for days, name in candidates:
        groups[name].append(days)
    rows = approx_time_to_close_bounds_job(spark, f"{data_dir}/sf0.01").collect()
    assert {r["agency_name"]: r["count"] for r in rows} == {name: len(v) for name, v in groups.items()}
    for r in rows:
        v, n = groups[r["agency_name"]], r["count"]
        for got, low, high in ((r["p025_days"], 0.015, 0.035), (r["p975_days"], 0.965, 0.985)):
            assert v[max(1, math.floor(low * n)) - 1] <= got <= v[min(n, math.ceil(high * n) + 1) - 1]


def test_trimmed_report_is_exact_for_an_allowed_cutoff(spark, data_dir, candidates):
    got = {r["agency_name"]: r for r in approx_time_to_close_job(spark, f"{data_dir}/sf0.01").collect()}
    kept = sum(r["count"] for r in got.values())
    n = len(candidates)
    # The cutoff is the least value dropped; all values below it stay.
    cutoff = candidates[kept][0]
    assert cutoff >= candidates[max(1, math.floor(0.9998 * n)) - 1][0]
    groups = defaultdict(list)
    for days, name in candidates:
        if days < cutoff:
            groups[name].append(days)
    assert got.keys() == groups.keys()
    for name, v in groups.items():
        assert got[name]["count"] == len(v)
        assert got[name]["avg_days_to_close"] == pytest.approx(np.mean(v), abs=0.00501)
        if len(v) > 1:
            assert got[name]["std_days_to_close"] == pytest.approx(np.std(v, ddof=1), abs=0.00501)
