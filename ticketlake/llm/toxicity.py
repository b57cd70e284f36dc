"""Toxicity scores from boosted trees over dense traits of a text.

A lexicon of words that mark toxic texts is learned from labelled ones. The traits are how dense such
words are, how near they stand to a second-person word, and the rates of capitals, punctuation and
letters disguised by digits or symbols. Isotonic regression turns the trees' output into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm import words
from ticketlake.llm.storage import written

SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "ti usted ustedes vosotros"
).split()
NEAR = 5
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def learn_lexicon(texts: DataFrame, size: int = 200, least: int = 5) -> dict[str, float]:
    """The words that most mark toxic texts, with the log of how much likelier they are in them.

    ``texts`` has text and toxic (0 or 1). A word needs ``least`` toxic texts; ``size`` bounds the result.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = texts.select("toxic", F.explode(F.array_distinct(F.split(lower, NOT_LETTERS))).alias("word")).filter("word <> ''")
    counts = found.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).filter(F.col("bad") >= least)
    bad, good = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    lift = F.log((F.col("bad") + 0.5) / ((bad or 0) + 1)) - F.log((F.col("good") + 0.5) / ((good or 0) + 1))
    best = counts.select("word", lift.alias("lift"), (lift * F.col("bad")).alias("gain")).filter("lift > 0.7").orderBy(F.desc("gain"), "word").limit(size)
    return {r["word"]: r["lift"] for r in best.collect()}


def _hashes(terms: list[str]) -> np.ndarray:
    return words.word_hashes(pa.array(terms or [""]), letters=True)[0]


def _share(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[offsets[1:]] - sums[offsets[:-1]])


def toxic_traits(text: Column, lexicon: dict[str, float]) -> Column:
    """The dense traits of a text as an array of doubles; a null text has those of an empty one."""
    terms, lifts = _hashes(list(lexicon)), np.array(list(lexicon.values()), dtype=np.float64)
    order = np.argsort(terms)
    terms, lifts = terms[order], lifts[order]
    second = _hashes(SECOND_PERSON)

    def traits_of(column: pa.Array) -> np.ndarray:
        raw, offsets = words.text_bytes(column)
        hashes, at = words.word_hashes(column, letters=True)
        place = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
        hit = (terms[place] == hashes) if len(terms) and len(lifts) else np.zeros(len(hashes), bool)
        lift = np.where(hit, lifts[place], 0.0) if len(lifts) else np.zeros(len(hashes))
        you = np.concatenate([[0], np.cumsum(np.isin(hashes, second))])
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        index = np.arange(len(hashes))
        near = you[np.minimum(index + NEAR + 1, at[owner + 1])] > you[np.maximum(index - NEAR, at[owner])]
        letter = words._LETTERS[raw]
        sign = np.isin(raw, np.frombuffer(b"0123456789@$!*", np.uint8))
        disguised = np.zeros(len(raw), bool)
        disguised[1:-1] = letter[:-2] & sign[1:-1] & letter[2:]
        n, chars = np.maximum(np.diff(at), 1), np.maximum(np.diff(offsets), 1)
        strong = lift > 2.0
        return np.stack([
            _share(hit, at) / n, _share(lift, at) / n, _share(lift, at), _share(strong, at), _share(strong, at) / n,
            _share(hit & near, at) / n, _share(strong & near, at), np.log1p(np.diff(at)),
            _share((raw >= 65) & (raw <= 90), offsets) / chars, _share(~letter & (raw > 32) & ((raw < 48) | (raw > 57)), offsets) / chars,
            _share(disguised, offsets) / n,
        ], axis=1)

    @F.arrow_udf("array<double>")
    def traits(column: pa.Array) -> pa.Array:
        batches = words.small_batches(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), "text")
        parts = [traits_of(b["text"]) for b in batches]
        flat = np.concatenate(parts) if parts else np.zeros((0, 11))
        return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())

    return traits(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, lexicon_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every document.

    ``labels`` has doc_id and toxic (1 or 0; others are ignored). The lexicon is learned from at most
    ``lexicon_rows`` labelled documents, the trees from four fifths of all labelled ones and the
    calibration from the rest. Null texts count as empty. Without labels of both kinds in each part
    every score is the share of toxic labels.
    """
    known = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = known.orderBy(F.xxhash64("doc_id")).limit(lexicon_rows)
    read = written(texts.join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(read)
    traits = written(texts.select("doc_id", toxic_traits(F.col("text"), lexicon).alias("x")), "toxicity-traits")
    vectors = traits.select("doc_id", array_to_vector("x").alias("features"))

    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    labelled = written(traits.join(known, "doc_id").select("x", F.col("toxic").cast("double").alias("label"), part.alias("calibrates")), "toxicity-known")
    kinds = {(r[0], r[1]): r[2] for r in labelled.groupBy("calibrates", "label").count().collect()}
    if len(kinds) < 4:
        share = sum(n for (_, label), n in kinds.items() if label) / max(1, sum(kinds.values()))
        return traits.select("doc_id", F.lit(share).alias("score"))
    labelled = labelled.withColumn("features", array_to_vector("x")).drop("x")
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, seed=1).fit(labelled.filter("NOT calibrates"))
    raw = F.get(vector_to_array("probability"), F.lit(1))
    outcome = model.transform(labelled.filter("calibrates")).select("label", raw.alias("p"))
    calibrated = IsotonicRegression(featuresCol="p").fit(outcome).setFeaturesCol("p")
    scored = calibrated.transform(model.transform(vectors).select("doc_id", raw.alias("p")))
    return scored.select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))
