"""Operators that keep all columns of their input also keep those with unusual names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketlake.llm.exact_dedup import drop_duplicates
from ticketlake.llm.mixing import mix_sources, repeat_by_copies
from ticketlake.llm.near_duplicates import drop_near_duplicates
from ticketlake.llm.quality_rules import keep_good
from ticketlake.llm.url_filter import judge_urls

COLUMNS = ["a.b", "c`d", "doc_id", "text", "source", "kept"]
WORDS = " ".join(f"word{n}" for n in range(60))


@pytest.fixture()
def documents(spark):
    # Made-up documents for the test.
    rows = [(1, "x", n, text, "s", True) for n, text in enumerate([WORDS, WORDS, WORDS + " more", "quite another text " * 9, None, ""])]
    return spark.createDataFrame(rows, "`a.b` int, `c``d` string, doc_id long, text string, source string, kept boolean")


@pytest.mark.parametrize("stage", [keep_good, drop_duplicates, drop_near_duplicates, lambda d: repeat_by_copies(mix_sources(d))])
def test_stages_keep_all_columns(documents, stage):
    kept = stage(documents)
    assert kept.columns == COLUMNS
    assert all(r[0] == 1 and r[1] == "x" for r in kept.collect())


def test_verdicts_keep_all_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "`p.q` int, url string")
    rules = spark.createDataFrame([("com/", "block")], "rule string, verdict string")
    judged = judge_urls(pages, rules)
    assert judged.columns == ["p.q", "url", "host", "path", "rule", "verdict"]
    assert {r["p.q"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "allow"}
