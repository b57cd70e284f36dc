"""Operators stay right when one key holds a third of all rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ticketlake.operators.dedup import first_arrival
from ticketlake.operators.percentiles import exact_percentiles


def test_first_arrival_with_a_hot_key(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 400)}")
        rows.append((i // 50, i % 50, key, f"v{i}"))
    rows += rows[:20]  # a re-landed page: exact copies of the first rows
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "page long, pos int, unique_key string, value string").repartition(8)
    got = {(r["unique_key"], r["page"], r["pos"]) for r in first_arrival(df).collect()}
    firsts: dict = {}
    nulls = set()
    for page, pos, key, _ in rows:
        if key is None:
            nulls.add((None, page, pos))
        elif key not in firsts or (page, pos) < firsts[key]:
            firsts[key] = (page, pos)
    assert got == {(k, p, q) for k, (p, q) in firsts.items()} | nulls


def test_percentiles_with_a_hot_group(spark):
    rnd = random.Random(2)
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", rnd.expovariate(0.5)) for i in range(9000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = exact_percentiles(df, "v", [0.025, 0.975], ["g"], most_sorted=1000).collect()
    groups: dict = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for r in got:
        assert r["value"] == pytest.approx(float(np.percentile(groups[r["g"]], r["p"] * 100)), rel=1e-12)
