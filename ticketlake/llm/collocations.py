"""Phrases whose words keep together, mined length by length from sorted occurrence relations.

An occurrence relation lists the phrases of one length in the order of piece and position. A merge join of
neighbouring positions gives the relation of the next length. Its phrases are counted, and only occurrences
of frequent ones go on: the others are dropped before the next join.

The words' relation is stored in blocks of a few megabytes of text, as a column of items in order of
position with an empty place between pieces. So each join is one pass inside a block, and only a block's
distinct phrases and their counts are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm import words
from ticketlake.llm.storage import written

# Bytes of text in a block.
BLOCK_BYTES = 8 << 20
# Bits in the table that tells which phrases are frequent (8 MB). With very many of them it also lets
# others pass, which are then dropped by their counts.
TABLE_BITS = 26
NONE = -1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])

BLOCK = "lang string, total long, words array<string>, counts array<long>, items array<int>"


def _list(values) -> pa.Array:
    """An array whose only value is the list of all ``values``."""
    values = pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def word_items(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in order, and the place of each; pieces are a place apart."""
    ended = pc.binary_join_element_wise(texts, *(pa.scalar(part, pa.large_string()) for part in ("", "\n")))
    raw = _LOWER[words.text_bytes(ended)[0]]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_ENDS_WORD[raw], out=inside[1:-1])
    begins = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(raw[inside[1:-1]]))
    piece = np.cumsum(_ENDS_PIECE[raw])[begins]
    new = np.diff(piece, prepend=piece[:1]) > 0
    return found.dictionary_encode(), np.arange(len(begins)) + np.cumsum(new)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.small_batches(batches, "text", BLOCK_BYTES):
        texts = batch["text"].cast(pa.large_string()).fill_null("")
        for lang in pc.unique(batch["lang"]):
            found, places = word_items(texts.filter(pc.equal(batch["lang"], lang)))
            codes = found.indices.to_numpy()
            items = np.full(places[-1] + 1 if len(places) else 0, NONE, np.int32)
            items[places] = codes
            counts = np.bincount(codes, minlength=len(found.dictionary))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()]), pa.array([len(codes)]), _list(found.dictionary.cast(pa.string())), _list(counts), _list(items)],
                names=["lang", "total", "words", "counts", "items"],
            )


def _phrase_hashes(ids: list[np.ndarray]) -> np.ndarray:
    """A bit of the table of frequent phrases for each phrase, given as one array for each of its words."""
    hashes = np.zeros(len(ids[0]), np.uint64)
    for word in ids:
        hashes = words.mixed(hashes + word.view(np.uint64))
    return hashes >> np.uint64(64 - TABLE_BITS)


def _set(table: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
    """Whether the bit of each phrase is set."""
    bits = _phrase_hashes(ids)
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def _frequent_table(phrases: DataFrame, columns: list[str]) -> np.ndarray:
    """The table with the bits of all ``phrases``; at most 2 ** (TABLE_BITS - 6) rows reach the driver."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes([batch[c].to_numpy() for c in columns]).view(np.int64))], names=["bit"])

    found = phrases.select(columns).mapInArrow(bits, "bit long").selectExpr("bit div 64 AS at", "shiftleft(1L, cast(bit % 64 AS int)) AS ones")
    rows = found.groupBy("at").agg(F.bit_or("ones").alias("ones")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["ones"].to_numpy()
    return table.view(np.uint64)


def joined_occurrences(items: np.ndarray, ids: np.ndarray, frequent: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases of a block that are one word longer than there are tables in ``frequent``.

    Returns the ids of their words, an array for each word, and how often the block has each phrase.
    """
    places = np.flatnonzero(items != NONE)
    phrase = items[places].astype(np.int64)
    for length, table in enumerate(frequent, 1):
        alive = _set(table, [ids[items[places + k]] for k in range(length)])
        here = np.zeros(len(items) + 1, dtype=bool)
        here[places[alive]] = True
        both = alive & here[places + 1]
        places = places[both]
        pairs = phrase[both] * len(ids) + items[places + length]
        _, first, phrase, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
    return [ids[items[places[first] + k]] for k in range(len(frequent) + 1)], counts


def _longer(tables, columns: list[str]):
    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                items, ids = (batch[c][k].values.to_numpy() for c in ("items", "ids"))
                found, counts = joined_occurrences(items, ids, tables.value)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(counts)], names=[*columns, "counts"])

    return longer


def _word_id(seed: int, lang, word):
    return F.xxhash64(lang, word, F.lit(seed))


def _frequent_words(blocks: DataFrame, least: int) -> tuple[DataFrame, int]:
    """Words with ``least`` occurrences or more and their 64-bit ids, and a seed that gives no id twice."""
    local = blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).withColumnRenamed("words", "phrase")
    for seed in itertools.count():
        # Dealt by id, so that words with the same id are found without another shuffle.
        dealt = local.withColumn("w0", _word_id(seed, F.col("lang"), F.col("phrase"))).repartition("w0")
        counted = dealt.groupBy("w0", "lang", "phrase").agg(F.sum("counts").alias("a"))
        by_id = counted.groupBy("w0").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.sum("a").alias("a"), F.count("*").alias("same"))
        found = written(by_id.filter((F.col("a") >= least) | (F.col("same") > 1)), "phrases-1")
        if found.filter("same > 1").isEmpty():
            return found.drop("same"), seed


def frequent_phrases(documents: DataFrame, most_words: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that a language has ``least`` times or more.

    Returns lang, phrase, length and a (occurrences within pieces, overlaps included), and each
    language's number of words as lang and n. See ``collocations`` for pieces, words and nulls.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    blocks = written(texts.mapInArrow(_blocks, BLOCK), "phrase-blocks", "zstd", rows_at_once=1)
    totals = blocks.groupBy("lang").agg(F.sum("total").alias("n"))
    single, seed = _frequent_words(blocks, least)
    relation = blocks.select("items", F.transform("words", lambda word: _word_id(seed, F.col("lang"), word)).alias("ids"))

    level, tables = single, []
    phrases = single.select("lang", "phrase", F.lit(1).alias("length"), "a")
    for length in range(2, most_words + 1):
        tables.append(_frequent_table(level, [f"w{k}" for k in range(length - 1)]))
        columns = [f"w{k}" for k in range(length)]
        longer = relation.mapInArrow(_longer(context.broadcast(tables), columns), ", ".join(f"{c} long" for c in [*columns, "counts"]))
        counted = longer.groupBy(columns).agg(F.sum("counts").alias("a")).filter(F.col("a") >= least)
        shorter = level.select(*columns[:-1], "lang", "phrase")
        last = single.select(F.col("w0").alias(columns[-1]), F.col("phrase").alias("_word"))
        named = counted.join(shorter, columns[:-1]).join(last, columns[-1]).withColumn("phrase", F.concat_ws(" ", "phrase", "_word"))
        level = written(named.drop("_word"), f"phrases-{length}")
        phrases = phrases.unionByName(level.select("lang", "phrase", F.lit(length).alias("length"), "a"))
    return phrases, totals


def _part(start, length):
    return F.array_join(F.slice("parts", start, length), " ")


def scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: l, r and score.

    A cut splits the phrase in two; its score is a million times a * a / (l * r), rounded down, with l
    and r the occurrences of the two parts. Of equal scores the cut after fewer words counts. Products
    are decimals of 38 digits, which hold the counts of corpora of up to 10 ** 15 words.
    """
    known = phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("a").alias("_a"))
    cuts = phrases.filter("length > 1").withColumn("parts", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("head", _part(F.lit(1), F.col("k"))).withColumn("tail", _part(F.col("k") + 1, F.col("length") - F.col("k"))).drop("parts")
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_part"))).withColumnRenamed("_a", count).drop("_lang", "_part")
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("_square", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("_parts", l * r)
    weakest = F.min(F.struct(F.expr("_square div _parts").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "length", "a").agg(weakest).select("lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, how often the most frequent of those occurs."""
    longer = phrases.filter("length > 2").withColumn("parts", F.split("phrase", " "))
    inner = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    return inner.select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and cut into pieces at line breaks and at any of ``.,;:!?``, and pieces into
    words at spaces and tabs. Phrases lie within pieces. Candidates have 2 to ``most_words`` words and occur
    ``least`` times or more; see ``scored`` for the score. Candidates inside a longer one that occurs
    ``covered_percent`` % as often are left out. Ties go to the more frequent phrase, then by text.

    Null texts have no words, and a null language counts as ``und``. Repeated rows count each time. Without
    candidates, as for an empty table, the result is empty. Other columns are not read.
    """
    phrases, totals = frequent_phrases(documents, most_words, least)
    judged = scored(phrases).join(_covered(phrases), ["lang", "phrase"], "left")
    kept = judged.filter(F.coalesce(100 * F.col("_longer") < covered_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
