"""Documents drawn to resemble a target: checksums, weights and ranks equal a plain computation."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pytest

from ticketlake.llm import target_resampling
from tests.llm.odd_rows import SCHEMA, odd_documents


def _features(text: str | None, most_words: int) -> tuple[int, list[bytes]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]


def test_running_checksums_give_those_of_all_runs():
    for text in (None, "", "One", "Über 12 dogs-and CATS " * 9, "a " + "y" * 70_000 + " b"):
        words, features = _features(text, 4)
        found = target_resampling.ngram_crcs(text, 4)
        assert (found[0], found[1].tolist()) == (words, [zlib.crc32(f) for f in features])


@pytest.mark.parametrize("most_words, target", [(1, ["in the end", None, "new york"]), (3, ["as well as the big dog"]), (1, [])])
def test_draw_matches_a_plain_computation(spark, most_words, target):
    rows, buckets = odd_documents(), 1000
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = target_resampling.draw_by_target(documents, spark.createDataFrame([(t,) for t in target], "text string"), most_words, buckets)

    features = [(row[0], *_features(row[1], most_words)) for row in rows]
    s, t = (collections.Counter(zlib.crc32(f) % buckets for fs in some for f in fs) for some in ([f for _, _, f in features], [_features(x, most_words)[1] for x in target]))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    expected = []
    for doc, words, fs in features:
        weight = sum(gains[zlib.crc32(f) % buckets] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        expected.append((doc, words, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, doc) for doc, words, _, _, score in expected if words >= 20)
    drawn = collections.defaultdict(list)
    for rank, (_, doc) in enumerate(able[: 10 * len(able) // 100], 1):
        drawn[doc].append(rank)
    want = [(doc, n, weight, score, drawn[doc].pop() if drawn[doc] else None) for doc, _, n, weight, score in expected]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_drawn_documents_keep_their_columns(spark):
    documents = spark.createDataFrame([*odd_documents(), (None, "in the end " * 30, "en", "", 1, 1)], SCHEMA)
    target = spark.createDataFrame([("in the end",)], "text string")
    drawn = target_resampling.resembling(documents, target, percent=50)
    assert drawn.columns == documents.columns and 0 < drawn.count() < documents.count()
    assert target_resampling.resembling(documents.limit(0), target).count() == 0
