"""Phrases and their scores equal a count of every window of words."""

from __future__ import annotations

import collections
import itertools
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ticketlake.llm import collocations
from ticketlake.llm.storage import written
from tests.llm.odd_rows import SCHEMA, odd_documents


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _expected(rows, most_words, least, covered_percent, most):
    counts, totals = collections.Counter(), collections.Counter()
    for row in rows:
        lang = "und" if row[2] is None else row[2]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(row[1])):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    found = collections.defaultdict(list)
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = collections.Counter()
    for (lang, phrase), a in candidates.items():
        for i, j in itertools.combinations(range(len(phrase) + 1), 2):
            if j - i < len(phrase):
                covered[lang, phrase[i:j]] = max(covered[lang, phrase[i:j]], a)
    for (lang, phrase), a in candidates.items():
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        l, r = min(cuts, key=lambda cut: 1_000_000 * a * a // (cut[0] * cut[1]))
        if 100 * covered[lang, phrase] < covered_percent * a:
            found[lang].append((-(1_000_000 * a * a // (l * r)), -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, best in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:most], 1)
    }


@pytest.mark.parametrize("most_words, least, percent, most, block", [(3, 10, 50, 2000, 8 << 20), (4, 2, 80, 15, 300), (2, 5, 50, 7, 300)])
def test_collocations_match_all_windows(spark, monkeypatch, most_words, least, percent, most, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    rows = odd_documents()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations.collocations(documents, most_words, least, percent, most).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(rows, most_words, least, percent, most)


def test_no_collocations_without_documents_or_repeats(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "a b c", "en", "", 1, 1), (2, None, None, "", 1, 1)], SCHEMA)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    counts = [("a", 1, 9 * 10**14), ("b", 1, 8 * 10**14), ("a b", 2, 7 * 10**14 + 1)]
    phrases = spark.createDataFrame([("en", p, n, a) for p, n, a in counts], "lang string, phrase string, length int, a long")
    assert [r["score"] for r in collocations.scored(phrases).collect()] == [1_000_000 * (7 * 10**14 + 1) ** 2 // (72 * 10**28)]


def test_large_rows_are_stored_one_by_one(spark):
    blocks = written(spark.range(5, numPartitions=1), "large-rows", rows_at_once=1)
    assert [pq.ParquetFile(urlparse(f).path).num_row_groups for f in blocks.inputFiles()] == [5]
