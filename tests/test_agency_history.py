"""Requests under the agency name of their creation day, against a search through all states of the dimension."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import agency_history
from ticketlake.plans.agency_history import name_periods, requests_named_when_created
from ticketlake.schema import FACT_COLUMNS, FACT_SCHEMA
from ticketlake.sources.tables import read_agencies, read_feed

# Made-up names after each load: the day of the load, then the codes' names.
STATES = [
    (None, {"A": "Roads", "B": None}),
    (dt.date(2025, 3, 10), {"A": "Streets", "B": None, "C": "Parks"}),
    (dt.date(2025, 3, 5), {"A": "Streets", "B": "Water", "C": "Green"}),
    (dt.date(2025, 4, 1), {"A": "Roads", "B": "Water", "C": "Green"}),
    (dt.date(2025, 4, 1), {"A": "Ways", "B": "Water", "C": "Green", "D": "New"}),
]


def _name_on(states, code, day):
    visible = [names for since, names in states if since is None or since <= day]
    if code in visible[-1]:
        return visible[-1][code]
    return next((names[code] for _, names in states if code in names), None)


def test_periods_equal_a_search_through_all_states(spark):
    rows = [(code, name, version, since) for version, (since, names) in enumerate(STATES) for code, name in names.items()]
    periods = name_periods(spark.createDataFrame(rows, "agency string, agency_name string, version long, since date"))
    days = [dt.date(2025, 3, 1) + dt.timedelta(k) for k in range(40)]
    requests = [(code, f"{day}T10:00:00.000") for code in ("A", "B", "C", "D", "E", None) for day in days] + [("A", "junk"), ("A", None)]
    fact = spark.createDataFrame([tuple({"unique_key": str(k), "agency": a, "created_date": d}.get(c) for c in FACT_COLUMNS) for k, (a, d) in enumerate(requests)], FACT_SCHEMA)
    current = spark.createDataFrame(list(STATES[-1][1].items()), "agency string, agency_name string")
    found = requests_named_when_created(fact, periods, current).collect()
    assert len(found) == len(requests)
    for r in found:
        code, text = requests[int(r["unique_key"])]
        day = dt.date.fromisoformat(text[:10]) if text and text != "junk" else None
        assert r["name_when_created"] == (_name_on(STATES, code, day) if day else None)
        assert r["current_name"] == STATES[-1][1].get(code)
    for _, spans in periods.toPandas().groupby("agency"):
        assert spans["valid_from"].isna().sum() == 1 and spans["valid_until"].isna().sum() == 1


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_loaded_requests_take_the_name_of_their_day(spark, data_dir, dataset, monkeypatch):
    root, states = f"{data_dir}/{dataset}", [(None, dict(read_agencies(spark, f"{data_dir}/{dataset}").collect()))]
    load = agency_history.run_load

    def watched(store, rows, window, day):
        snap = load(store, rows, window, day=day)
        states.append((day, dict(store.read("agencies").collect())))
        return snap

    monkeypatch.setattr(agency_history, "run_load", watched)
    found = agency_history.requests_named_when_created_job(spark, root).collect()
    assert [s for s, _ in states[1:]] == [r[0] for r in read_feed(spark, root).groupBy("run_no").agg(F.min("fetched_at").cast("date").alias("d")).orderBy("run_no").select("d").collect()]
    differing = Counter()
    for r in found:
        text = r["created_date"] or ""
        try:
            day = dt.datetime.fromisoformat(text).date() if len(text) == 23 else None
        except ValueError:
            day = None
        assert r["name_when_created"] == (_name_on(states, r["agency"], day) if day else None)
        assert r["current_name"] == states[-1][1].get(r["agency"])
        differing[r["name_when_created"] != r["current_name"]] += 1
    assert differing[True] and differing[False]
