"""Address pairs equal those of comparing every address with every other."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from ticketlake.plans.address_variants import address_variants
from ticketlake.sources.tables import read_store


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(rows: list[tuple]) -> list[tuple]:
    counts = Counter((z, a) for z, a in rows if z is not None and a is not None)
    blocks = defaultdict(list)
    for z, a in counts:
        text = re.sub(" +", " ", a).strip(" ").upper()
        blocks[z, re.sub("[^0-9]", "", text)].append((a, text))
    pairs = []
    for (z, _), some in blocks.items():
        for (a, ta), (b, tb) in itertools.combinations(sorted(some), 2):
            if abs(len(ta) - len(tb)) <= 2 and (edits := _edits(ta, tb)) <= 2:
                pairs.append((z, a, b, edits, counts[z, a], counts[z, b]))
    return sorted(pairs)


def test_random_texts(spark):
    r = random.Random(5)
    # Made-up addresses for the test, short and of few letters, so that many are close.
    rows = [("z", "".join(r.choice("abé 1") for _ in range(r.randrange(0, 9)))) for _ in range(500)]
    rows += [(r.choice("yz"), "12 " + "".join(r.choice("ab") for _ in range(r.randrange(6, 12)))) for _ in range(400)]
    rows += [(None, "12 a"), ("z", None), ("z", "  12  A B"), ("z", "12 a b"), ("z", "12 a b"), ("z", "\U0001f600x"), ("z", "￮x")]
    got = address_variants(spark.createDataFrame(rows, "incident_zip string, incident_address string"))
    want = _all_pairs(rows)
    assert len(want) > 1000 and sorted(tuple(x) for x in got.collect()) == want
    assert address_variants(spark.createDataFrame([], "incident_zip string, incident_address string")).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_stored_addresses(spark, data_dir, dataset):
    fact = read_store(spark, f"{data_dir}/{dataset}")
    rows = [tuple(x) for x in fact.select("incident_zip", "incident_address").collect()]
    assert sorted(tuple(x) for x in address_variants(fact).collect()) == _all_pairs(rows)


def test_no_side_of_the_search_is_broadcast(spark, capsys):
    fact = spark.createDataFrame([("10001", "12 ELM STREET")], "incident_zip string, incident_address string")
    address_variants(fact).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
