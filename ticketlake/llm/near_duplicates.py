"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two sets of shingles as similar as asked for differ in few shingles: at most ``h``. All possible
shingles are dealt by hash into at least ``h + 2`` segments, so similar sets agree on a whole segment,
and a document is indexed by the hash of what it has in each of its first ``h + 1``. The number of
segments goes by size: documents fall into size bands and also appear in each larger band where a
partner may be. A segment with one shingle or none would match by chance far too often. It counts only
together with the next one, which may then differ by one shingle (indexed with each one left out); by
counting differences, similar documents still meet somewhere. Whatever meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm import words
from ticketlake.llm.components import connected_components
from ticketlake.llm.storage import named, written
from ticketlake.llm.url_filter import bit_table, may_hold

BAND_RATIO = 1.4
BAND_START = 4
# Segments with fewer shingles count only together with the next.
STRONG = 2


def most_differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles can be in just one of two sets that are ``percent`` similar, one of this size."""
    return sizes * (100 - percent) // percent


def _signatures(shingles: np.ndarray, offsets: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each set in its given size band (-1: none), and the set each belongs to."""
    sizes = np.diff(offsets)
    reach = most_differences(sizes, percent) + 1
    largest = np.floor(BAND_START * BAND_RATIO ** (band + 1.0)).astype(np.int64) + 1
    cells = np.where((band >= 0) & (reach > 1), most_differences(largest, percent) + 2, 0)
    used = np.repeat(cells > 0, sizes)
    kept = shingles[used]
    first = np.concatenate([[0], np.cumsum(cells)])
    # Shingles ascend within a set, and so do their segments: each segment is one run.
    segment = ((kept >> np.uint64(32)) * np.repeat(cells, sizes)[used].astype(np.uint64)) >> np.uint64(32)
    cell = np.repeat(first[:-1], sizes)[used] + segment.astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=first[-1]))])
    values = words.mixed(kept)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    owner = np.repeat(np.arange(len(sizes)), cells)
    place = np.arange(first[-1]) - first[owner]
    content = sums[ends[1:]] - sums[ends[:-1]]
    counts = np.diff(ends)
    label = words.mixed((band[owner].astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64))
    indexed = place < reach[owner]

    strong = np.flatnonzero(indexed & (counts >= STRONG))
    weak = np.flatnonzero(indexed & (counts < STRONG))
    variants = counts[weak + 1]
    at = np.repeat(weak, variants)
    left_out = np.arange(len(at)) - np.repeat(np.cumsum(variants) - variants, variants) + ends[at + 1]
    both = words.mixed(content + label)
    entries = np.concatenate([
        both[strong],
        words.mixed(both[weak] + content[weak + 1]),
        words.mixed(both[at] + content[at + 1] - values[left_out]),
    ])
    return entries, owner[np.concatenate([strong, weak, at])]


def index_entries(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All index entries of the sets and the set each belongs to, repeats within a set removed."""
    sizes = np.diff(offsets)
    band = np.floor(np.log(np.maximum(sizes, 1) / BAND_START) / np.log(BAND_RATIO)).astype(np.int64)
    band = np.maximum(band, 0)
    beyond = np.floor(np.log(np.maximum(sizes * 100 // percent, 1) / BAND_START) / np.log(BAND_RATIO)).astype(np.int64)
    more = np.maximum(beyond - band, 0)
    found = [_signatures(shingles, offsets, np.where(k <= more, band + k, -1), percent) for k in range(more.max(initial=0) + 1)]
    entries, owners = zip(*found, strict=True)
    return np.concatenate(entries), np.concatenate(owners)


# 64-bit words of the sketches that rule out most false candidates: two sets differ in at least as many
# shingles as their sketches differ in bits. A sketch can't tell sets apart that are too large for it, so
# those with more than half of WORD_SHINGLES for each word of it also have a wide one, which grows with the set.
SKETCH_WORDS = 8
WORD_SHINGLES = 120
# So many of a document's earlier index entries come along with each one. Large texts that are nearly similar
# enough share hundreds of entries; they are compared only where they share none of those just before.
EARLIER_ENTRIES = 8
# The filter for documents to compare in full never grows beyond this many 64-bit words (8 MB).
MOST_FILTER_WORDS = 1 << 20
PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, wide array<long>"


def _sketches(shingles: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """For each set, the parity of its shingles' count in each of ``64 * width`` cells."""
    n, bits = len(offsets) - 1, 64 * width
    owner = np.repeat(np.arange(n), np.diff(offsets))
    flags = np.zeros(n * bits, np.uint8)
    np.bitwise_xor.at(flags, owner * bits + (words.mixed(shingles) % np.uint64(bits)).astype(np.int64), 1)
    return np.packbits(flags, bitorder="little").view("<i8")


def _wide_sketch(shingles: np.ndarray) -> np.ndarray | list:
    """The wide sketch of one set, twice as wide as the common one at least; empty for a small set."""
    size = len(shingles)
    if 2 * size <= WORD_SHINGLES * SKETCH_WORDS:
        return []
    return _sketches(shingles, np.array([0, size]), max(2 * SKETCH_WORDS, 1 << int((size - 1) // WORD_SHINGLES).bit_length()))


def _profile(width: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text"):
            shingles, offsets = words.shingle_sets(*words.word_hashes(batch["text"]), width)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mixed(shingles))])
            sizes = np.diff(offsets)
            wide = [_wide_sketch(shingles[start : start + size]) for start, size in zip(offsets.tolist(), sizes.tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(offsets)),
                    pa.array((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)),
                    pa.array((other[offsets[1:]] - other[offsets[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(offsets), dtype=np.int32) * SKETCH_WORDS, _sketches(shingles, offsets, SKETCH_WORDS)),
                    pa.array(wide, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "wide"],
            )

    return profile


def _entries(width: int, percent: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text"):
            found, owner = index_entries(*words.shingle_sets(*words.word_hashes(batch["text"]), width), percent)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch["doc_id"].take(pa.array(owner))], names=["entry", "doc_id"])

    return entries


def _shingles(width: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text"):
            sets, offsets = words.shingle_sets(*words.word_hashes(batch["text"]), width)
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), sets.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "shingles"])

    return shingles


def _narrowed(wide: Column, other: Column) -> Column:
    """The wide sketch with its halves laid over each other if ``other`` is half as wide."""
    half = F.floor(F.size(wide) / 2).cast("int")
    folded = F.transform(F.slice(wide, 1, half), lambda bits, k: bits.bitwiseXOR(F.get(wide, k + half)))
    return F.when(half == F.size(other), folded).otherwise(wide)


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of the rows a and b allow the similarity."""
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    most = (100 - percent) * (small + large)
    differing = sum((F.bit_count(F.col("a.sketch")[k].bitwiseXOR(F.col("b.sketch")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    one, other = _narrowed(F.col("a.wide"), F.col("b.wide")), _narrowed(F.col("b.wide"), F.col("a.wide"))
    # Bits that only one sketch has, as when just one set is large, say nothing.
    wide = F.aggregate(F.zip_with(one, other, lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0))), F.lit(0), lambda n, m: n + m)
    return (100 * small >= percent * large) & (differing * (100 + percent) <= most) & (wide * (100 + percent) <= most)


def _split_by_filter(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``documents`` whose doc_id may be among ``ids`` (a written table), and those where it can't be.

    Only the first part, little more than the ids asked for, then needs a join that moves texts. A full
    filter puts more documents there, never fewer.
    """
    size = min(MOST_FILTER_WORDS, ids.count() // 8 + 1)
    table = bit_table(ids.select(F.col("doc_id").alias("key")), size)
    flagged = documents.withColumn("_filter", table.scalar())
    may = F.coalesce(may_hold(F.col("_filter"), F.col("doc_id"), size), F.lit(False))
    return flagged.filter(may).drop("_filter"), flagged.filter(~may).drop("_filter")


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose whole shingle sets are ``percent`` similar."""
    pairs = written(pairs, "similar-candidates")
    asked = written(pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct(), "similar-asked")
    likely, _ = _split_by_filter(documents, asked)
    sets = written(likely.join(asked, "doc_id", "left_semi").mapInArrow(_shingles(width), "doc_id long, shingles array<long>"), "similar-sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
    both = both.join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v")
    common = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("u", "v")


def _meetings(members: DataFrame, light: DataFrame, percent: int) -> DataFrame:
    """Pairs u < v of different components that share an entry and may link; most of them come once.

    ``members`` has a row for each document of an entry: entry, doc_id and component. At the first entry that two
    documents share, neither has an earlier one in common with the other, so each pair comes at least once.
    """
    before = Window.partitionBy("doc_id").orderBy("entry").rowsBetween(-EARLIER_ENTRIES, -1)
    members = written(members.withColumn("before", F.collect_list("entry").over(before)).join(light, "doc_id"), "similar-open")
    apart = (F.col("a.entry") == F.col("b.entry")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component"))
    first = ~F.arrays_overlap("a.before", "b.before")
    met = members.alias("a").join(members.alias("b"), apart & _may_link(percent) & first)
    return met.select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Texts are lower-cased (A-Z) and cut into words; a text's set holds its distinct shingles of
    ``width`` words, or all its words as one shingle if it has fewer. Two documents link when their
    sets share at least ``percent`` % of their union. ``component_id`` is the smallest doc_id that
    links lead to, the document's own included. Documents without words (null or blank text) and
    rows without an id link with nothing. Shingles are compared by 64-bit hashes.

    Equal sets are settled first. Then every bucket of the index compares its members with the
    smallest one, which joins true groups quickly, and only members still in different groups are
    compared with each other, at the first entry they share and few others. So large groups of copies don't
    multiply into pairs, and no link is lost.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = written(texts.mapInArrow(_profile(width), PROFILE), "similar-profiles")
    whole = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = whole.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = written(
        whole.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(sets.filter("first < last").drop("last"), ["n_shingles", "set_a", "set_b"])
        .filter("doc_id <> first")
        .select("doc_id", "first"),
        "similar-copies",
    )
    maybe, single = _split_by_filter(texts.filter("doc_id IS NOT NULL"), copies)
    single = single.unionByName(maybe.join(copies, "doc_id", "left_anti"))

    entries = single.mapInArrow(_entries(width, percent), "entry long, doc_id long")
    # Rows of two numbers that Spark can spill: even a bucket of many copies passes through one task.
    bucket = Window.partitionBy("entry")
    met = entries.select("*", F.min("doc_id").over(bucket).alias("pivot"), F.max("doc_id").over(bucket).alias("last"))
    met = written(met.filter("pivot < last").drop("last").distinct(), "similar-buckets")
    found = written(profiles.join(met.select("doc_id").distinct(), "doc_id", "left_semi"), "similar-sketches")
    light = found.select("doc_id", "n_shingles", "sketch", "wide")

    stars = met.filter("pivot <> doc_id").select(F.col("pivot").alias("u"), F.col("doc_id").alias("v")).distinct()
    stars = stars.join(light.alias("a"), F.col("u") == F.col("a.doc_id")).join(light.alias("b"), F.col("v") == F.col("b.doc_id"))
    links = written(_verified(stars.filter(_may_link(percent)).select("u", "v"), texts, width, percent), "similar-links")
    groups = connected_components(links)

    member = met.join(groups, F.col("doc_id") == F.col("id"), "left").select("entry", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    divided = member.groupBy("entry").agg(F.min("component").alias("c"), F.max("component").alias("d")).filter("c < d").select("entry")
    rest = _meetings(member.join(divided, "entry", "left_semi"), light, percent).distinct()
    links = links.unionByName(_verified(rest, texts, width, percent))
    links = links.unionByName(copies.select(F.col("first").alias("u"), F.col("doc_id").alias("v")))

    groups = connected_components(links)
    return profiles.join(groups, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with the smallest doc_id of each group of near duplicates; all columns kept."""
    groups = near_duplicate_groups(documents, width, percent)
    dropped = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*map(named, documents.columns))
