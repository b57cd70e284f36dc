"""A quality score learned from preferences: of two documents, which is the better one.

The Bradley-Terry model gives each document a score such that the odds of one being preferred to
another are the exponential of the difference. With scores linear in a document's traits this is a
logistic regression on differences of traits.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.storage import written
from ticketlake.llm.text_measures import measures

WORDS, LETTERS, CHARS = "greatest(m.n_words, 1)", "greatest(m.n_letters, 1)", "greatest(m.word_chars, 1)"
TRAITS = (
    f"m.n_symbols / {WORDS}",
    f"m.n_repeat_words / {WORDS}",
    "m.n_dup_lines / m.n_lines",
    f"m.n_capitals / {LETTERS}",
    f"m.n_marks / {WORDS}",
    f"m.n_twins / {WORDS}",
    f"m.n_digits / {CHARS}",
    f"m.word_chars / {WORDS} / 10",
    "log1p(m.n_words) / 10",
)


def _traits() -> Column:
    """Traits of the measures ``m``, each with its square root, which tells low values apart."""
    values = [F.expr(trait).cast("double") for trait in TRAITS]
    return F.array(*values, *[F.sqrt(v) for v in values])


def rank_quality(documents: DataFrame, labels: DataFrame, boundary: float = 0.3) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every document.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored). Each bad document meets good
    ones by chance, about as many pairs as there are labelled documents. The score quantile at the
    share of bad labels is mapped to ``boundary``. Null texts count as empty. Without labels of both
    kinds every score is ``boundary``.
    """
    traits = written(documents.select("doc_id", measures(F.col("text").cast("string")).alias("m")).select("doc_id", _traits().alias("x")), "ranking-traits")
    known = written(traits.join(labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"), "ranking-known")
    bad, count = known.agg(F.sum(1 - F.col("quality")), F.count("*")).first()
    if not bad or bad == count:
        return traits.select("doc_id", F.lit(float(boundary)).alias("score"))

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(int(min(bad, count - bad)))).alias("slot")
    better = known.filter("quality = 1").select(slot, F.col("x").alias("better"))
    worse = known.filter("quality = 0").select(slot, F.col("x").alias("worse"))
    pairs = better.join(worse, "slot").withColumn("label", F.pmod(F.xxhash64("better"), F.lit(2)).cast("double"))
    difference = F.zip_with("better", "worse", lambda a, b: (a - b) * (2 * F.col("label") - 1))
    pairs = written(pairs.select("label", array_to_vector(difference).alias("features")), "ranking-pairs")
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(pairs)

    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    strength = F.aggregate(F.zip_with("x", weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    threshold = known.agg(F.percentile_approx(strength, F.lit(bad / count), F.lit(10000))).first()[0]
    shift = math.log(boundary / (1 - boundary)) - threshold
    return traits.select("doc_id", (1 / (1 + F.exp(-(strength + shift)))).alias("score"))
