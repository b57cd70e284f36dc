"""Exact percentiles match NumPy's linear interpolation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ticketlake.operators import percentiles
from ticketlake.operators.percentiles import exact_percentiles, percentile_cutoff


def _rows():
    rnd = random.Random(7)
    rows = []
    for _ in range(6000):
        g = rnd.choice(["a", "b", None, "hot", "hot", "hot"])
        v = rnd.choice([round(rnd.random() * 100, 3), 5.0, 5.0, 0.0])
        rows.append((g, v))
    rows += [("single", 1.5), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0), ("a", None)]
    return rows


@pytest.mark.parametrize("most_sorted", [1_000_000, 100, 1])
def test_grouped_percentiles_match_numpy(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(percentiles, "STEPS", 16)
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.025, 0.5, 0.975, 0.9999]
    got = exact_percentiles(df, "v", probs, ["g"], most_sorted=most_sorted).collect()
    by_group: dict = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert len(got) == len(by_group) * len(probs)
    for r in got:
        values = by_group[r["g"]]
        assert r["n"] == len(values)
        assert r["value"] == pytest.approx(float(np.percentile(values, r["p"] * 100)), rel=1e-12, abs=1e-12)


def test_values_of_very_different_sizes(spark):
    values = [-1e300, -1.0, 0.0, 1e-300, 2e-300, 3e-300, 1.0, 1.0 + 2**-52, 1e200] * 3
    got = exact_percentiles(spark.createDataFrame([(v,) for v in values], "v double"), "v", [0.0, 0.4, 0.5, 1.0], most_sorted=2).collect()
    for r in got:
        assert r["value"] == pytest.approx(float(np.percentile(values, r["p"] * 100)), rel=1e-12)


def test_global_cutoff(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    values = [v for _, v in rows if v is not None]
    got = exact_percentiles(df, "v", [0.9999]).collect()
    assert got[0]["value"] == pytest.approx(float(np.percentile(values, 99.99)), rel=1e-12)
    cut = percentile_cutoff(df, "v", 0.9999).first()
    assert cut["n"] == len(values)
    empty = percentile_cutoff(df.where("false"), "v", 0.9999).first()
    assert empty["n"] == 0 and empty["cutoff"] is None


def test_consecutive_index_matches_sorted_order(spark):
    from ticketlake.operators.numbering import consecutive_index

    keys = random.Random(3).sample(range(1_000_000), 2000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["row_index"] for r in consecutive_index(df, "k", ranges=7).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}
