"""Splitting the store into lookups, comparing it with the feed, landed pages and the location stream."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter

import pytest
from ticketlake.plans.loads import load_landed_pages_job, replay_feed_runs_job
from ticketlake.plans.lookups import LOCATION_COLUMNS
from ticketlake.plans.normalize import COMPLAINT_COLUMNS, normalize_requests_job, read_normalized, write_normalized
from ticketlake.plans.reconcile import delivered_requests, reconcile_store
from ticketlake.schema import FACT_COLUMNS, FACT_SCHEMA, SOURCE_COLUMNS
from ticketlake.sources.tables import read_feed, read_store
from tests.compare import assert_same_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_normalized_requests_lose_nothing(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    rows = normalize_requests_job(spark, root).collect()
    expected = read_store(spark, root).select(*FACT_COLUMNS).collect()
    assert Counter(tuple(r)[:-2] for r in rows) == Counter(map(tuple, expected))
    for name, columns in (("complaint_id", COMPLAINT_COLUMNS), ("location_id", LOCATION_COLUMNS)):
        pairs = {(r[name], tuple(r[c] for c in columns)) for r in rows}
        assert len(pairs) == len({i for i, _ in pairs}) == len({v for _, v in pairs})


def test_complaint_texts_join_after_locations(spark, scratch, capsys):
    """The join with the long lookup moves the requests, so they get their complaint texts only after it."""
    made_up = dict.fromkeys(FACT_COLUMNS) | {"unique_key": "1", "complaint_type": "Noise", "city": "Queens"}
    write_normalized(spark.createDataFrame([tuple(made_up.values())], FACT_SCHEMA), f"{scratch}/tables")
    rows = read_normalized(spark, f"{scratch}/tables")
    rows.explain()
    last_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "complaint_id" in last_join
    assert [(r["unique_key"], r["complaint_type"], r["city"]) for r in rows.collect()] == [("1", "Noise", "Queens")]


def _problems(stored, delivered):
    """Brute force over collected rows."""
    by_key: dict = {}
    for r in stored:
        by_key.setdefault(r["unique_key"], []).append(r)
    out = []
    for d in delivered:
        copies = by_key.get(d["unique_key"], [])
        if any(all(s[c] == d[c] for c in FACT_COLUMNS) for s in copies):
            continue
        changed = sorted(c for c in FACT_COLUMNS if copies and all(s[c] != d[c] for s in copies))
        out.append((d["unique_key"], "different" if copies else "missing", d["run_no"], d["page"], d["pos"], changed))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_reconciled_store_matches_brute_force(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    delivered = delivered_requests(read_feed(spark, root))
    for stored in (replay_feed_runs_job(spark, root), read_store(spark, root)):
        expected = _problems(stored.select(*FACT_COLUMNS).collect(), delivered.collect())
        assert expected
        assert_same_rows(reconcile_store(stored, delivered).collect(), expected, dataset)


def test_key_stored_twice_may_differ_without_a_changed_column(spark):
    def row(**values):
        return tuple(values.get(c) for c in FACT_COLUMNS)

    stored = spark.createDataFrame([row(unique_key="1", city="a", status="x"), row(unique_key="1", city="b", status="y")], FACT_SCHEMA)
    delivered = spark.createDataFrame([(1, 1, 0, *row(unique_key="1", city="a", status="y"))], f"run_no int, page long, pos int, {', '.join(f'{c} double' if c in ('latitude', 'longitude') else f'{c} string' for c in FACT_COLUMNS)}")
    assert [tuple(r) for r in reconcile_store(stored, delivered).collect()] == [("1", "different", 1, 1, 0, [])]


def test_new_page_rows_are_loaded_past_a_failed_page(spark, scratch):
    """Made-up pages: a failed fetch between two pages, and a request that the store already has."""

    def page(*rows):
        out = io.StringIO()
        writer = csv.DictWriter(out, SOURCE_COLUMNS)
        writer.writeheader()
        writer.writerows(rows)
        return out.getvalue()

    def request(key, status):
        return {"unique_key": key, "created_date": "2025-07-02T10:00:00.000", "agency": "A", "agency_name": "Roads", "status": status}

    old = {"unique_key": "1", "created_date": "2025-07-01T10:00:00.000", "agency": "A", "status": "Open"}
    spark.createDataFrame([tuple(old.get(c) for c in FACT_COLUMNS)], FACT_SCHEMA).write.parquet(f"{scratch}/request_store.parquet")
    spark.createDataFrame([("A", "Roads")], "agency string, agency_name string").write.parquet(f"{scratch}/agency_dim.parquet")
    at = dt.datetime(2025, 7, 10)
    pages = [(1, at, 200, page(request("1", "Closed"))), (2, at, 503, "{}"), (3, at, 200, page(request("2", "Open"), request("1", "Late")))]
    spark.createDataFrame(pages, "page_id long, fetched_at timestamp_ntz, http_status int, body string").write.parquet(f"{scratch}/request_pages.parquet")
    got = load_landed_pages_job(spark, scratch).select("unique_key", "status").collect()
    assert sorted(map(tuple, got)) == [("1", "Closed"), ("2", "Open")]
