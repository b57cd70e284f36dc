"""Draw documents that resemble a target text collection, by importance weights over hashed n-grams.

The weight of a document is the mean log ratio of how often the target and the corpus have its n-grams.
N-grams are counted in buckets by their CRC-32. Each text is scanned once: its words, joined by single
spaces, give a running CRC at the end of each word. The CRC of any n-gram follows from the two running
CRCs around it, as a CRC is linear over GF(2): what came before the n-gram is shifted past it and
cancelled. So longer n-grams cost no further scan.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm import words
from ticketlake.llm.storage import written
from ticketlake.operators.numbering import consecutive_index

_WORD = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
# Bytes of a word as they are, A-Z as a-z, all others as spaces.
_NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD else 0x20 for b in range(256))
FEATURES = "doc_id long, n_words long, buckets array<int>"


# What one step of the CRC makes of each value of its lowest byte.
_STEP = np.array([zlib.crc32(bytes([b ^ 0xFF])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)


def _appended(crc: np.ndarray, byte: int) -> np.ndarray:
    """The CRCs after one more byte."""
    state = ~crc
    return ~(_STEP[(state ^ np.uint32(byte)) & np.uint32(0xFF)] ^ (state >> np.uint32(8)))


def _shift_tables(most_bits: int = 40) -> list[np.ndarray]:
    """For each k, what 2 ** k further zero bytes make of each byte of a CRC, as a (4, 256) table."""
    tables = [np.stack([_STEP, *(np.arange(256, dtype=np.uint32) << np.uint32(k) for k in (0, 8, 16))])]
    while len(tables) < most_bits:
        tables.append(np.stack([_through(tables[-1], row) for row in tables[-1]]))
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC's part in the CRC of a text that goes on for ``lengths`` more bytes."""
    crc = crc.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> bit & 1)
        crc[some] = _through(_SHIFTS[bit], crc[some])
    return crc


def ngram_crcs(text: str | None, most_words: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the CRC-32 of each run of 1 to ``most_words`` of them."""
    found = (text or "").encode().translate(_NORMALISED).split()
    after = np.fromiter(itertools.accumulate(found, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(found) + 1)
    ends = np.cumsum([0, *map(len, found)]) + np.arange(len(found) + 1)
    before = _appended(after[:-1], 0x20)
    runs = []
    for n in range(1, min(most_words, len(found)) + 1):
        lengths = ends[n:] - ends[:-n] - 1
        runs.append(after[n:] ^ shifted(before[: len(before) - n + 1], lengths))
    return len(found), np.concatenate(runs) if runs else np.zeros(0, np.uint32)


def _features(most_words: int, buckets: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text"):
            counts, crcs = zip(*(ngram_crcs(t, most_words) for t in batch["text"].to_pylist()), strict=True)
            offsets = np.cumsum([0, *map(len, crcs)]).astype(np.int32)
            found = (np.concatenate(crcs) % np.uint32(buckets)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, found)], names=["doc_id", "n_words", "buckets"])

    return features


def _bucket_counts(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    return count


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, found in ((s, corpus), (t, target)):
        counts[list(found)] = list(found.values())
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weights(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["buckets"]
            n = found.value_lengths().to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[found.flatten().to_numpy()])])
            ends = np.cumsum(n)
            weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], pa.array(n.astype(np.int64)), pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _texts(documents: DataFrame, id_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def draw_by_target(
    documents: DataFrame, target: DataFrame, most_words: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank, null where not drawn.

    Texts are lower-cased (A-Z); letters, digits and all non-ASCII characters make words. Features are the
    runs of 1 to ``most_words`` words, repeats counted. ``weight`` is the mean gain of a document's features
    (see ``bucket_gains``), 0 without any. ``score`` adds noise that depends on ``seed`` and doc_id alone, so
    that taking the highest scores draws documents without replacement in proportion to exp(weight / 1000).
    Drawn are ``percent`` % of the documents with ``least_words`` words or more; ties go to the smaller id.

    Null texts have no words. Rows without an id have no score and are never drawn. Repeated rows count
    each time. Empty tables give empty results; an empty ``target`` favours words that the corpus lacks.
    """
    features = written(_texts(documents, "doc_id").mapInArrow(_features(most_words, buckets), FEATURES), "target-features")
    wanted = target.select(F.lit(0).alias("doc_id"), "text")
    wanted = _texts(wanted, "doc_id").mapInArrow(_features(most_words, buckets), FEATURES)
    corpus_counts, target_counts = (
        dict(f.mapInArrow(_bucket_counts(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()) for f in (features, wanted)
    )
    weighed = features.mapInArrow(_weights(bucket_gains(corpus_counts, target_counts, buckets)), "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")
    scores = written(weighed.withColumn("score", F.col("weight") + noise), "target-scores")

    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    in_order = scores.filter(able).withColumn("_order", F.struct(-F.col("score"), "doc_id"))
    most = scores.filter(F.col("n_words") >= least_words).count() * percent // 100
    ranked = consecutive_index(in_order, "_order", "_index").withColumn("rank", F.when(F.col("_index") < most, F.col("_index") + 1))
    rest = scores.filter(~F.coalesce(able, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))


def resembling(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The ``documents`` that ``draw_by_target`` draws, all columns kept."""
    drawn = draw_by_target(documents, target, **options).filter("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn")).distinct()
    return documents.join(drawn, F.col("doc_id") == F.col("_drawn"), "left_semi")
