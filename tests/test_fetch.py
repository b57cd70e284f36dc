"""The fetching load: its source filter, reading to the end, and failures that publish nothing."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from ticketlake.plans.feed import first_load_window
from ticketlake.plans.fetch import fetch_and_load, source_filter
from ticketlake.schema import SOURCE_COLUMNS
from ticketlake.store import SnapshotStore

WINDOW = first_load_window(dt.date(2025, 7, 10))


def _land(folder, number: int, keys: list[str], created: str, columns=SOURCE_COLUMNS) -> None:
    # Made-up requests for the test.
    rows = pd.DataFrame([{"unique_key": k, "created_date": created, "agency": "A1"} for k in keys], columns=list(columns))
    rows.to_csv(folder / f"page-{number:06d}.csv", index=False)


def _source(folder) -> dict[str, str]:
    return {"transport": "files", "folder": str(folder), "limit": "2", "readers": "2"}


def test_filter_text():
    mark = dt.datetime(2025, 6, 1, 12, 30, 0, 123456)
    assert source_filter(None, None, WINDOW) == "created_date between '2024-06-15T00:00:00.000' and '2025-07-10T23:59:59.000'"
    assert source_filter(mark, None, WINDOW) == "created_date >= '2025-06-01T12:30:00.123'"
    assert source_filter(mark, mark, WINDOW).startswith("resolution_action_updated_date >= '2025-06-01T12:30:00.123' OR ")


def test_calls_continue_and_failures_publish_nothing(spark, tmp_path):
    first, second, broken = tmp_path / "first", tmp_path / "second", tmp_path / "broken"
    for folder in (first, second, broken):
        folder.mkdir()
    for number in range(5):
        _land(first, number, [f"{number}a", f"{number}b"], "2025-06-01T00:00:00.000")
    home = str(tmp_path / "store")
    fetch_and_load(SnapshotStore(spark, home), _source(first), WINDOW)
    assert SnapshotStore(spark, home).read("fact").count() == 10

    _land(broken, 0, ["x"], "2025-07-01T00:00:00.000")
    _land(broken, 2, ["y"], "2025-07-01T00:00:00.000")
    with pytest.raises(Exception, match="page-000001"):
        fetch_and_load(SnapshotStore(spark, home), _source(broken), WINDOW)
    _land(broken, 1, ["z"], "2025-07-01T00:00:00.000", columns=["unique_key", "created_date"])
    with pytest.raises(Exception, match="lacks source columns"):
        fetch_and_load(SnapshotStore(spark, home), _source(broken), WINDOW)
    assert SnapshotStore(spark, home).current().version == 0

    # Older than the mark that the first call left, and newer.
    _land(second, 0, ["old"], "2025-05-01T00:00:00.000")
    _land(second, 1, ["0a", "new"], "2025-06-02T00:00:00.000")
    loaded = fetch_and_load(SnapshotStore(spark, home), _source(second), WINDOW)
    keys = {r["unique_key"] for r in SnapshotStore(spark, home).read("fact").collect()}
    assert loaded.version == 1 and len(keys) == 11 and "new" in keys and "old" not in keys
