"""A two-run load worked out by hand, and small edge cases of the operators."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ticketlake.functions import days_between, parse_date_text, percent_as_text, round_half_even
from ticketlake.plans import audits, demand, durations
from ticketlake.plans.feed import first_load_window
from ticketlake.plans.lookups import high_water_marks
from ticketlake.plans.loads import LoadInterrupted, run_load
from ticketlake.schema import SOURCE_COLUMNS
from ticketlake.store import SnapshotStore, files_of

# Made-up fetched rows for the test (page, pos, then the columns the reports read).
RUN_1 = """page,pos,unique_key,created_date,closed_date,agency,agency_name,status,resolution_action_updated_date,borough
0,0,1,2025-01-01T00:00:00.000,2025-01-02T00:00:00.000,AAA,Alpha,Closed,2025-01-02T00:00:00.000,BRONX
0,1,2,2025-01-05T00:00:00.000,2025-01-08T00:00:00.000,AAA,Alpha,Closed,,BRONX
0,2,3,2025-01-10T00:00:00.000,,AAA,Alpha,Closed,2025-01-11T00:00:00.000,QUEENS
0,3,4,2025-01-15T00:00:00.000,2025-01-14T00:00:00.000,AAA,Alpha,Open,2025-01-16T00:00:00.000,Unspecified
0,4,5,2025-02-01T00:00:00.000,2025-02-01T12:00:00.000,BBB,Beta,,,
1,0,6,2025-02-02T00:00:00.000,2025-05-13T00:00:00.000,BBB,Beta,Closed,2025-02-03T00:00:00.000,BRONX
1,1,7,2025-02-10T00:00:00.000,,,,Open,,ELSEWHERE
1,2,8,2025-02-20T00:00:00.000,,BBB,Beta,In Progress,,QUEENS
1,3,1,2025-01-01T00:00:00.000,,AAA,Alpha,Open,,BRONX
"""

RUN_2 = """page,pos,unique_key,created_date,closed_date,agency,agency_name,status,resolution_action_updated_date,borough
0,0,2,2025-01-05T00:00:00.000,,AAA,Alpha,Open,,BRONX
0,1,6,2025-02-02T00:00:00.000,2025-05-13T00:00:00.000,BBB,Beta,Closed,2025-02-03T00:00:00.000,BRONX
0,2,8,2025-02-20T00:00:00.000,2025-02-22T00:00:00.000,BBB,Beta Renamed,Closed,2025-02-22T00:00:00.000,
0,3,9,2025-03-01T00:00:00.000,,CCC,Gamma,Open,,BROOKLYN
0,4,0,2019-06-01T00:00:00.000,,AAA,Alpha,Assigned,2025-02-25T00:00:00.000,QUEENS
"""


def _feed(spark, text: str, run_no: int):
    rows = []
    for rec in csv.DictReader(io.StringIO(text)):
        full = {c: (rec.get(c) or None) for c in SOURCE_COLUMNS}
        rows.append((int(rec["page"]), int(rec["pos"]), run_no, dt.datetime(2025, 6, 1), *[full[c] for c in SOURCE_COLUMNS]))
    schema = "page bigint, pos int, run_no int, fetched_at timestamp_ntz, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def two_runs(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    window = first_load_window(dt.date(2025, 6, 1))
    first = run_load(store, _feed(spark, RUN_1, 1), window)
    return store, first, window


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_first_run(spark, two_runs):
    store, snap, window = two_runs
    assert window == (dt.datetime(2024, 5, 7), dt.datetime(2025, 6, 1, 23, 59, 59))
    fact, dim = store.read("fact"), store.read("agencies")
    assert snap.counts["fetched"] == 9 and fact.count() == 8
    assert fact.where("unique_key = '1'").first()["status"] == "Closed"
    totals = {r["agency"]: r["total_count_by_agency"] for r in store.read("totals").collect()}
    assert totals == {"AAA": 4.0, "BBB": 3.0, None: 1.0}
    marks = high_water_marks(fact).first()
    assert (marks[0], marks[1]) == (dt.datetime(2025, 2, 20), dt.datetime(2025, 2, 3))

    q1 = _by(audits.resolution_audit(fact, dim).collect(), "agency_name", "status_closed", "Resolved")
    assert set(q1) == {("Alpha", "Closed", "Unresolved"), ("Alpha", "Not Closed", "Resolved")}
    assert all(r["Count"] == 1 and r["total_count_by_agency"] == 4.0 and r["percent_of_total_count"] == 25.0 for r in q1.values())
    q2 = _by(audits.closed_date_audit(fact, dim).collect(), "agency_name", "status_closed", "closed_date_present")
    assert set(q2) == {("Alpha", "Closed", "No Closed Date"), ("Alpha", "Not Closed", "Closed Date Present")}
    q3 = _by(audits.backlog_by_status(fact, dim).collect(), "agency_name", "status")
    assert q3[("Alpha", "Open")]["percent_of_total_count"] == 25.0
    assert q3[("Beta", "In Progress")]["percent_of_total_count"] == pytest.approx(100 / 3)
    assert q3[(None, "Open")]["total_count_by_agency"] is None and q3[(None, "Open")]["percent_of_total_count"] is None

    cut = durations.days_to_close_cutoff(fact, dim).first()
    assert cut["n"] == 4 and cut["cutoff"] == pytest.approx(99.9709, abs=1e-4) and cut["dropped"] == 1
    q4 = [tuple(r) for r in durations.time_to_close(fact, dim).collect()]
    assert q4 == [("Alpha", 2.0, 1.41, 2), ("Beta", 0.5, None, 1)]

    q5 = demand.monthly_per_capita(fact, demand.populations(spark)).collect()
    assert [r["month"] for r in q5] == ["2025-01", "2025-02"]
    jan, feb = q5
    assert jan["BRONX"] == pytest.approx(2 / 1419000) and jan["ELSEWHERE"] == 0 and jan["QUEENS"] == pytest.approx(1 / 2330000)
    assert feb["BRONX"] == pytest.approx(1 / 1419000) and feb["ELSEWHERE"] == 1 and feb["QUEENS"] == pytest.approx(1 / 2330000)


def test_second_run(spark, two_runs):
    store, _, window = two_runs
    run_load(store, _feed(spark, RUN_2, 2), window)
    fact = store.read("fact")
    rows = _by(fact.collect(), "unique_key")
    assert len(rows) == 10
    assert rows[("2",)]["status"] == "Closed"
    assert rows[("8",)]["status"] == "Closed" and rows[("8",)]["borough"] is None
    dim = {r["agency"]: r["agency_name"] for r in store.read("agencies").collect()}
    assert dim == {"AAA": "Alpha", "BBB": "Beta Renamed", "CCC": "Gamma"}
    totals = {r["agency"]: r["total_count_by_agency"] for r in store.read("totals").collect()}
    assert totals == {"AAA": 5.0, "BBB": 3.0, "CCC": 1.0, None: 1.0}
    marks = high_water_marks(fact).first()
    assert (marks[0], marks[1]) == (dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 25))


def test_replaying_a_run_changes_nothing(spark, two_runs):
    store, _, window = two_runs
    before = sorted(map(str, store.read("fact").collect()))
    run_load(store, _feed(spark, RUN_1, 1), window, use_marks=False)
    assert sorted(map(str, store.read("fact").collect())) == before


def test_interrupted_load_publishes_nothing(spark, two_runs):
    store, first, window = two_runs
    for step in ("staging", "fact", "totals", "commit"):
        with pytest.raises(LoadInterrupted):
            run_load(store, _feed(spark, RUN_2, 2), window, stop_before=step)
        assert store.current(refresh=True).version == first.version
    run_load(store, _feed(spark, RUN_2, 2), window)
    assert store.current(refresh=True).version == first.version + 1 and store.read("fact").count() == 10


def test_date_parsing_rules(spark):
    texts = [
        ("2025-01-01T00:00:00.000", dt.datetime(2025, 1, 1)),
        ("2025-01-01 10:11:12", dt.datetime(2025, 1, 1, 10, 11, 12)),
        ("2025-01-01", dt.datetime(2025, 1, 1)),
        ("2025-01-01T00:00:00.5", dt.datetime(2025, 1, 1, 0, 0, 0, 500000)),
        ("junk", None),
        ("2025-02-30T08:00:00.000", None),
        ("0000-00-00T00:00:00.000", None),
        ("2025-1-01", None),
        (" 2025-01-01", None),
        ("2025-01-01T24:00:00", None),
        ("2025-01-01T00:00:00.1234567", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [e for _, e in texts]


def test_days_across_daylight_saving(spark):
    # The test session runs in America/New_York; a wall-clock day stays 1.0 across the change.
    df = spark.createDataFrame([("2025-03-09T00:00:00", "2025-03-10T00:00:00")], "a string, b string")
    assert df.select(days_between(parse_date_text("a"), parse_date_text("b"))).first()[0] == 1.0


def test_rounding_and_percent_text(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 1.01, 0.55, 2.5]
    pct = spark.createDataFrame([(25.0,), (100 / 3,), (0.0005,), (None,)], "x double")
    assert [r[0] for r in pct.select(percent_as_text("x")).collect()] == ["25.000000", "33.333333", "0.000500", None]


def test_status_matching_is_exact(spark):
    rows = [("1", "A", "closed", None, None), ("2", "A", "Closed ", None, None), ("3", "A", None, "x", "x")]
    fact = spark.createDataFrame(rows, "unique_key string, agency string, status string, closed_date string, resolution_action_updated_date string")
    dim = spark.createDataFrame([("A", "Alpha")], "agency string, agency_name string")
    backlog = {r["status"]: r["Count"] for r in audits.backlog_by_status(fact, dim).collect()}
    assert backlog == {"closed": 1, "Closed ": 1}
    assert audits.resolution_audit(fact, dim).count() == 0
    assert all(r["total_count_by_agency"] == 3.0 for r in audits.backlog_by_status(fact, dim).collect())


def test_codes_sharing_a_name_take_the_larger_total(spark):
    rows = [("1", "P1", "Open"), ("2", "P1", "Open"), ("3", "P1", "Closed"), ("4", "P2", "Open")]
    fact = spark.createDataFrame(rows, "unique_key string, agency string, status string").withColumn(
        "closed_date", F.lit(None).cast("string")
    )
    dim = spark.createDataFrame([("P1", "Same"), ("P2", "Same")], "agency string, agency_name string")
    r = audits.backlog_by_status(fact, dim).first()
    assert (r["agency_name"], r["Count"], r["total_count_by_agency"]) == ("Same", 3, 3.0)


def test_trim_edge_cases(spark):
    schema = "unique_key string, agency string, created_date string, closed_date string, complaint_type string"
    dim = spark.createDataFrame([("A", "Alpha")], "agency string, agency_name string")
    one = spark.createDataFrame([("1", "A", "2025-01-01", "2025-01-02", None)], schema)
    assert durations.time_to_close(one, dim).count() == 0
    same = spark.createDataFrame([(str(i), "A", "2025-01-01", "2025-01-02", None) for i in range(5)], schema)
    assert durations.time_to_close(same, dim).count() == 0
    none = spark.createDataFrame([], schema)
    assert durations.time_to_close(none, dim).count() == 0
    assert durations.days_to_close_cutoff(none, dim).first()["dropped"] == 0


# Made-up third run for the test: one new key and one update of a key from the second run.
RUN_3 = """page,pos,unique_key,created_date,closed_date,agency,agency_name,status,resolution_action_updated_date,borough
0,0,10,2025-03-10T00:00:00.000,,CCC,Gamma,Open,,BRONX
0,1,9,2025-03-01T00:00:00.000,2025-03-06T00:00:00.000,CCC,Gamma,Closed,2025-03-06T00:00:00.000,BROOKLYN
"""


def test_loads_rewrite_only_files_holding_staged_keys(spark, two_runs):
    store, first, window = two_runs
    second = run_load(store, _feed(spark, RUN_2, 2), window)
    assert second.counts["fact_files_rewritten"] == len(second.replaced["fact"]) >= 1
    new_keys_only = run_load(store, _feed(spark, "page,pos,unique_key,created_date,agency,status\n0,0,11,2025-03-09T00:00:00.000,CCC,Open\n", 3), window)
    assert new_keys_only.counts["fact_files_rewritten"] == 0 and new_keys_only.replaced == second.replaced
    third = run_load(store, _feed(spark, RUN_3, 4), window)
    assert third.counts["fact_files_rewritten"] == 1
    rows = {r["unique_key"]: r for r in store.read("fact").collect()}
    assert len(rows) == 12 and rows["9"]["status"] == "Closed" and rows["11"]["status"] == "Open"
    totals = {r["agency"]: r["total_count_by_agency"] for r in store.read("totals").collect()}
    assert sum(totals.values()) == 12
    assert SnapshotStore(spark, store.root).read("fact").count() == 12


def test_one_changed_key_replaces_one_file_of_many(spark, scratch):
    keys = spark.range(1000, 3000).select(F.col("id").cast("string").alias("unique_key"))
    values = [F.lit("2025-01-01T00:00:00.000").alias(c) if c == "created_date" else F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS[1:]]
    feed = keys.select(F.lit(1).cast("long").alias("page"), F.col("unique_key").cast("int").alias("pos"), "unique_key", *values)
    feed = feed.select("page", "pos", F.lit(1).alias("run_no"), F.lit(dt.datetime(2025, 6, 1)).cast("timestamp_ntz").alias("fetched_at"), *SOURCE_COLUMNS)
    store, window = SnapshotStore(spark, f"{scratch}/store"), first_load_window(dt.date(2025, 6, 1))
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_load(store, feed, window)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    before = {r[0] for r in files_of(store.read("fact")).collect()}
    changed = feed.where("unique_key = '2000'").withColumn("status", F.lit("Closed"))
    second = run_load(store, changed, window)
    after = {r[0] for r in files_of(store.read("fact")).collect()}
    assert len(before) == 8 and len(before - after) == 1 and second.replaced["fact"] == list(before - after)
    rows = store.read("fact").select("unique_key", "status").collect()
    assert len(rows) == 2000 and [r["unique_key"] for r in rows if r["status"]] == ["2000"]
    assert store.read("totals").first()["total_count_by_agency"] == 2000


def test_compaction_keeps_rows_and_merges_parts(spark, two_runs):
    store, first, window = two_runs
    run_load(store, _feed(spark, "page,pos,unique_key,created_date,agency,status\n0,0,21,2025-03-09T00:00:00.000,CCC,Open\n", 2), window)
    run_load(store, _feed(spark, "page,pos,unique_key,created_date,agency,status\n0,0,21,2025-03-10T00:00:00.000,CCC,Closed\n", 3), window)
    before = sorted(map(str, store.read("fact").collect()))
    assert len(store.current().tables["fact"]) == 3 and len(store.current().replaced["fact"]) == 1
    snap = store.compact("fact", max_parts=1)
    assert len(snap.tables["fact"]) == 1 and snap.counts["compacted_parts"] == 3 and not snap.replaced
    assert sorted(map(str, store.read("fact").collect())) == before
    assert store.compact("fact", max_parts=1) is None


def test_incremental_totals_equal_a_recount(spark, data_dir, scratch):
    from ticketlake.plans.audits import agency_totals
    from ticketlake.plans.feed import fetch_day
    from ticketlake.plans.loads import adopt_dataset
    from ticketlake.sources.tables import read_feed

    root = f"{data_dir}/odd"
    store = SnapshotStore(spark, f"{scratch}/store")
    adopt_dataset(spark, store, root)
    feed = read_feed(spark, root)
    for run in (1, 2, 3):
        run_load(store, feed.where(F.col("run_no") == run), first_load_window(fetch_day(feed, run)))
        recount = agency_totals(store.read("fact"), store.read("agencies")).collect()
        assert sorted(map(tuple, store.read("totals").collect()), key=str) == sorted(map(tuple, recount), key=str)


def test_marks_come_from_file_marks_and_survive_compaction(spark, two_runs):
    store, first, window = two_runs
    run_load(store, _feed(spark, RUN_2, 2), window)
    run_load(store, _feed(spark, "page,pos,unique_key,created_date,agency,status\n0,0,31,2025-04-01T00:00:00.000,CCC,Open\n", 3), window)
    snap = store.current()
    assert "file_marks" in snap.tables
    from ticketlake.plans.loads import combined_marks

    assert tuple(combined_marks(store.read("file_marks")).first()) == tuple(high_water_marks(store.read("fact")).first())
    store.compact("fact", max_parts=1)
    # The next load sees marks of the compacted table: key 32 is older than the created mark.
    run_load(store, _feed(spark, "page,pos,unique_key,created_date,agency,status\n0,0,32,2025-03-15T00:00:00.000,CCC,Open\n", 4), window)
    keys = {r["unique_key"] for r in store.read("fact").collect()}
    assert "31" in keys and "32" not in keys
    assert tuple(combined_marks(store.read("file_marks")).first()) == tuple(high_water_marks(store.read("fact")).first())
