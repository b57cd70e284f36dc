"""Shards by jump hashing: every row once, no gaps, and growth that moves rows only into the new shard."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import sharding
from tests.llm.odd_rows import SCHEMA, odd_documents


def test_more_shards_take_rows_only_into_themselves(spark):
    numbers = [1, 2, 3, 8, 9, 10, 200, 201]
    keys = spark.range(20_000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in numbers]).toPandas()
    for n, more in ((1, 2), (2, 3), (8, 9), (9, 10), (200, 201)):
        moved = keys[keys[f"s{n}"] != keys[f"s{more}"]]
        assert (moved[f"s{more}"] == n).all() and len(moved) == pytest.approx(len(keys) / more, abs=5 * (len(keys) / more) ** 0.5)
    for n in numbers[:-2]:
        assert keys[f"s{n}"].value_counts().reindex(range(n)).to_numpy() == pytest.approx(len(keys) / n, abs=5 * (len(keys) / n) ** 0.5)


def test_shards_hold_every_row_once(spark):
    rows = [*odd_documents(), (None, "a", None, "", 1, 1), (None, None, None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sharding.shard_documents(documents, 3).collect()
    assert collections.Counter(tuple(r["row"]) for r in found) == collections.Counter(rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    by_key = collections.defaultdict(set)
    for r in found:
        by_key[r["row"]["doc_id"]].add(r["shard"])
    assert all(len(shards) == 1 for shards in by_key.values())


def test_no_documents_and_no_shards(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_documents(nothing, 4).count() == 0
    with pytest.raises(ValueError):
        sharding.jump_shard(F.col("doc_id"), 0)
