"""Quantiles of waiting times with open ends equal a plain product-limit computation."""

from __future__ import annotations

import random

import pytest

from ticketlake.operators.survival import survival_quantiles


def _time(rows: list[tuple[float, bool]], share: float):
    left = 1.0
    for t in sorted({days for days, ended in rows if ended}):
        left *= 1 - sum(1 for days, ended in rows if ended and days == t) / sum(1 for days, _ in rows if days >= t)
        if left <= share + 1e-10:
            return t
    return None


def test_quantiles_match_the_plain_estimate(spark):
    r = random.Random(4)
    groups = {"even": 0.0, "slow": 0.7, "open": 1.0, None: 0.3, "hot": 0.2}
    rows = {g: [(r.choice([0.0, 0.5, r.expovariate(0.3), 3.0]), r.random() >= share) for _ in range(900 if g == "hot" else 60)] for g, share in groups.items()}
    rows["one"] = [(2.5, True)]
    frame = spark.createDataFrame([(g, days, ended) for g, some in rows.items() for days, ended in some], "g string, days double, ended boolean")
    shares = (0.9, 0.75, 0.5, 0.25, 0.0)
    found = {x["g"]: x for x in survival_quantiles(frame, "g", shares).collect()}
    assert found.keys() == rows.keys()
    for g, some in rows.items():
        assert (found[g]["ended"], found[g]["waiting"]) == (sum(e for _, e in some), sum(not e for _, e in some))
        assert found[g]["times"] == pytest.approx([_time(some, s) for s in shares])
    assert survival_quantiles(frame.limit(0), "g", shares).count() == 0
