"""Corpus operators against brute force, exact round trips and known answers, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketlake.llm import exact_dedup, mixing, near_duplicates, packing, quality_ranking, quality_rules, token_archive, toxicity, url_filter, warc, words
from ticketlake.llm.components import connected_components
from ticketlake.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, size int, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(r: random.Random, n: int) -> str:
    return " ".join(r.choice(["river", "stone", "Light,", "quiet", "garden.", "seven", "winds", "über", "paper", "moves"]) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with null, empty, blank, repeated, near-copied and long texts, and columns named like the operators' own."""
    r = random.Random(5)
    texts = [_sentence(r, r.choice([3, 15, 60, 200])) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "one", "a b c d", "A B c d", _sentence(r, 5000)]
    for text in texts[:20]:
        parts = text.split(" ")
        parts[r.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), text]
    out = [(i, t, r.choice(["x", "y", "z", None]), 1, "own") for i, t in enumerate(texts)]
    return [*out, out[3], out[3]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_with_whole_documents(documents, nothing):
    mixed = mixing.mix_sources(documents.distinct()).toPandas()
    assert (mixed["copies"] <= 2).all() and (mixed["taken"] == mixed["copies"] * mixed["size"]).all()
    for _, source in mixed.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= max(source["size"]) / 2
    assert mixed.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    again = mixing.mix_sources(documents.distinct().repartition(5)).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(mixed["doc_id"], mixed["copies"]))
    assert mixing.repeat_by_copies(mixing.mix_sources(documents)).columns == documents.columns
    assert mixing.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_duplicates_match_grouping(documents, rows, nothing, keep):
    groups: dict[str, list[int]] = {}
    for row in rows:
        groups.setdefault(row[1] or "", []).append(row[0])
    marked = exact_dedup.mark_duplicates(documents, keep=keep).collect()
    assert len(marked) == len(rows) and sum(m["kept"] for m in marked) == len(groups)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for m in marked:
        ids = by_sha[m["text_sha256"]]
        assert (m["keep_id"], m["group_size"]) == ((min if keep == "min" else max)(ids), len(ids))
    assert exact_dedup.drop_duplicates(documents).columns == documents.columns
    assert exact_dedup.mark_duplicates(nothing).count() == 0


def test_near_duplicates_match_all_pairs(documents, rows, nothing):
    sets = {}
    for row in rows:
        found = WORD.findall((row[1] or "").lower().replace("Ü", "ü"))
        sets[row[0]] = {tuple(found[k : k + 4]) for k in range(len(found) - 3)} if len(found) >= 4 else {tuple(found)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicates.near_duplicate_groups(documents, width=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_texts_that_share_many_entries_are_compared_about_once(spark):
    """Made-up index: texts that share a third of 600 entries each are still compared at one or two."""
    rng = np.random.default_rng(3)
    entries = {doc: set(rng.choice(600, 300, replace=False).tolist()) for doc in range(20)} | {20: {700}, 21: {700, 701}, 22: {701}}
    members = spark.createDataFrame([(e, doc, doc % 7) for doc, of in entries.items() for e in of], "entry long, doc_id long, component long")
    light = spark.createDataFrame([(doc, 1000, [0] * 8, []) for doc in entries], "doc_id long, n_shingles long, sketch array<long>, wide array<long>")
    pairs = [tuple(r) for r in near_duplicates._meetings(members, light, 80).collect()]
    expected = {(u, v) for u in entries for v in entries if u < v and u % 7 != v % 7 and entries[u] & entries[v]}
    assert set(pairs) == expected
    assert len(pairs) < 4 * len(expected)


@pytest.mark.parametrize("percent", [40, 70, 85])
def test_similar_sets_of_any_sizes_meet_in_the_index(percent):
    r = np.random.default_rng(3)
    for size in range(10, 130):
        large = np.unique(r.integers(0, 2**64, size * 100 // percent, dtype=np.uint64))
        small = np.sort(r.permutation(large)[:size])
        entries, owner = near_duplicates.index_entries(np.concatenate([small, large]), np.array([0, size, size + len(large)]), percent)
        assert np.intersect1d(entries[owner == 0], entries[owner == 1]).size


def test_components_of_a_chain_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, 8), (8, 9), (9, 7), (3, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {k: 100 for k in range(100, 141)} | {7: 7, 8: 7, 9: 7}


def test_url_rules(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow")], "rule string, verdict string")
    urls = {
        "http://X.com/": ("com/", "allow"), "http://a.BAD.com/en/x?q": ("bad.com/en/", "block"), "http://www.bad.com/en/": ("www.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("com/", "allow"), "http://bad.com?/en/": (None, "allow"), "http://bad.org/en/": (None, "allow"), "bad.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()} == urls
    assert url_filter.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(urls)


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.BloomCascade("t", universe, universe.filter("key % 7 = 0"))
    wrong = cascade.attach(universe).filter(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0))
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_classifiers_on_held_out_rows(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    for scores, label, least in (
        (quality_ranking.rank_quality(documents, labels.filter(~held_out)), "quality", 0.97),
        (toxicity.score_toxicity(documents, labels.filter(~held_out)), "toxic", 0.9),
    ):
        known = scores.join(labels.filter(held_out), "doc_id").toPandas()
        rank, positive = known["score"].rank(), known[label] == 1
        n = positive.sum()
        assert (rank[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum()) > least


def test_quality_rules(spark, nothing):
    r = random.Random(1)
    good = [" ".join("".join(r.choice("aeiounrst") for _ in range(r.randint(2, 8))) for _ in range(80)) + "." for _ in range(200)]
    bad = [g.upper().replace(" ", "!! ") for g in good[:20]] + [" ".join([g[:40]] * 9) for g in good[:20]] + ["short", "", None]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    assert sorted(x[0] for x in quality_rules.judge_quality(docs).filter("kept").select("doc_id").collect()) == list(range(200))
    assert quality_rules.keep_good(docs).count() == 200 and quality_rules.keep_good(nothing).columns == nothing.columns


def test_encoder_equals_the_tokenizer():
    encoder = TextEncoder(TOKENIZER)
    texts = ["'s a  b", "  x", "a\n\n b\t c  ", "it's 's\0 d!!\0", "x\x1c!\x1d y", "a.b, c.,", "<|endoftext|> a", "a  b", "", None, " ", "\r\nq 12 3a", "é’s. ü,"]
    texts += ["a \n<|endoftext|>\n\n<|endoftext|>", "<|endoftext|>", "<|endoftext|", "a\n\n", "a.\n\n\n\n", "a\xa0\xa0", "\n\n", "a \n", "b\t\t"]
    plain = Tokenizer.from_file(TOKENIZER)
    whole = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == whole == encoder.encode(texts)


def test_token_archive_round_trip(documents, rows, nothing):
    encoder = TextEncoder(TOKENIZER)
    found = sorted(token_archive.round_trip(documents, TOKENIZER, end_id=2).collect(), key=lambda r: r["start"])
    at = 0
    for got, want in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = encoder.encode([want[1]])[0] + b"\2\0\0\0"
        assert tuple(got) == (want[0], at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    assert token_archive.round_trip(nothing, TOKENIZER).count() == 0


def test_damaged_block_is_noticed():
    ids = np.arange(1000, dtype="<u4") % 17
    frequencies = token_archive.scaled(np.bincount(ids))
    block = token_archive.encode_block(ids, frequencies)
    assert (token_archive.Decoder(frequencies).decode(block) == ids).all()
    with pytest.raises(ValueError):
        token_archive.Decoder(frequencies).decode(block[:50] + bytes([block[50] ^ 1]) + block[51:])


def test_packing_keeps_every_token_once(documents, rows, nothing):
    packed = packing.pack_documents(documents, TOKENIZER, length=256).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 256
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert packed["length"].sum() == sum(len(i) // 4 + 1 for i in TextEncoder(TOKENIZER).encode([r[1] for r in rows]))
    # No fewer sequences are possible than all tokens fill, or than there are pieces over half a sequence.
    fewest = max(packed["length"].sum() / 256, (packed["length"] > 128).sum())
    assert packed["sequence_id"].nunique() <= 1.05 * fewest + 1
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_long_documents_leave_packing_groups_small(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    documents = spark.createDataFrame([(i, "a " * (20_000 if i % 40 == 0 else 9)) for i in range(200)], "doc_id long, text string")
    packed = packing.pack_documents(documents, TOKENIZER, length=64).toPandas()
    full = packed[packed["length"] == 64]
    assert len(full) > 1500 and full["sequence_id"].is_unique and (full["sequence_id"] < 0).all()
    rest = packed[packed["length"] < 64]
    assert (rest["sequence_id"] >= 0).all() and (rest["sequence_id"] // 2**32).value_counts().max() < 60


def test_encoder_equals_the_tokenizer_on_any_mixture():
    r, plain = random.Random(1), Tokenizer.from_file(TOKENIZER)
    some = ["a", "B", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\u2009", "\u3000", "é", "à", "’s", "'s", "'t", "12", "½", "!", "%%", "_", "—", "”", "€", "\x85", "\x1c", "\0", "漢", "word", "don't", '"', "(", "ǅ", "ª", " \r\n"]
    texts = ["".join(r.choices(some, k=r.randrange(14))) for _ in range(30_000)]
    encoder = TextEncoder(TOKENIZER)
    for start in range(0, len(texts), 10):
        batch = texts[start : start + 10]
        assert encoder.encode(batch) == [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(batch, add_special_tokens=False)]


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    bins = packing.best_fit(lengths, np.array([200.0, 3.0, 15_000.0]))
    assert np.bincount(bins).max() <= 3 and np.bincount(bins, lengths).max() <= 200 and np.bincount(bins, lengths**2).max() <= 15_000


def test_web_archive_round_trip(spark):
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(1, "http://a.com/b", same), (2, "http://b.com/", None), (3, "http://a.com/a", same), (4, None, "x"), (5, "http://a.com/a", "x"), (6, "http://a.com/a", same)]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), F.timestamp_seconds("page_id")).collect()
    assert [r["page_id"] for r in found] == [4, 3, 5, 6, 1, 2]
    for r in found:
        payload = (pages[r["page_id"] - 1][2] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if r["page_id"] in (3, 6) else ("response", None))


@pytest.mark.parametrize("k", range(9))
def test_merge_of_sorted_runs(k):
    r = random.Random(k)
    runs = [sorted((r.randrange(30),) for _ in range(r.randrange(9))) for _ in range(k)]
    assert list(warc.merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


@pytest.mark.parametrize("piece", [3, 1 << 20])
def test_word_hashes_tell_words_apart(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE", piece)
    texts = ["a bc d", "", None, "bc\x0ba  Bc", "long-word x", "x"]
    hashes, offsets = words.word_hashes(pa.array(texts))
    found = [w.lower() for t in texts for w in WORD.findall(t or "")]
    assert list(np.diff(offsets)) == [len(WORD.findall(t or "")) for t in texts]
    assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))
