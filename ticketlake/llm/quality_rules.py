"""Quality rules that vote, weighed by how often they prove right.

Each rule looks at one trait of a text and votes good, votes bad or abstains. No labels are needed:
expectation-maximisation over the votes of the whole corpus estimates how often each rule votes each
way on good and on bad texts, and from that the probability that a text is good. One odd trait no
longer throws a text out, several do.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.storage import written
from ticketlake.llm.text_measures import measures

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Trait (a share), and the values up to which a text is good and from which it is bad; abstain between.
RULES = {
    "symbols": ("m.n_symbols / m.n_words", 0.05, 0.3),
    "repeats": ("m.n_repeat_words / m.n_words", 0.1, 0.3),
    "same_lines": ("m.n_dup_lines / m.n_lines", 0.1, 0.3),
    "capitals": ("m.n_capitals / greatest(m.n_letters, 1)", 0.15, 0.4),
    "marks": ("m.n_marks / m.n_words", 0.05, 0.3),
    "twin_words": ("m.n_twins / m.n_words", 0.05, 0.2),
    "digits": ("m.n_digits / greatest(m.word_chars, 1)", 0.1, 0.3),
    "odd_characters": ("(m.word_chars - m.n_letters - m.n_digits) / greatest(m.word_chars, 1)", 0.07, 0.1),
}
GOOD, BAD, ABSTAIN = 1, 0, 2
# What rules are taken to do before any vote is counted, on good and on bad texts. It weighs as much
# as PRIOR_SHARE of the corpus, so that rare kinds of bad texts don't pass for odd good ones.
PRIOR = {GOOD: (0.95, 0.4), BAD: (0.01, 0.35), ABSTAIN: (0.04, 0.25)}
PRIOR_SHARE = 0.1


def _votes() -> Column:
    vote = lambda trait, good, bad: F.when(F.expr(trait) <= good, GOOD).when(F.expr(trait) >= bad, BAD).otherwise(ABSTAIN)
    return F.array(*[vote(*rule) for rule in RULES.values()])


def posterior_of_votes(patterns: list[tuple[list[int], int]], rounds: int = 200) -> list[float]:
    """The probability that texts with each vote pattern are good.

    ``patterns`` holds each pattern with its number of texts: at most 3 ** rules entries however large
    the corpus is. A text is taken for good at first if fewer than a quarter of its votes are bad.
    """
    total = sum(n for _, n in patterns) or 1
    good = [0.95 if 4 * v.count(BAD) < len(v) - v.count(ABSTAIN) else 0.05 for v, _ in patterns]
    for _ in range(rounds):
        share = (sum(g * n for g, (_, n) in zip(good, patterns, strict=True)) + 1) / (total + 2)
        scores = [math.log(share) - math.log(1 - share)] * len(patterns)
        for k in range(len(RULES)):
            tally = {vote: [PRIOR_SHARE * total * p for p in shares] for vote, shares in PRIOR.items()}
            for g, (votes, n) in zip(good, patterns, strict=True):
                tally[votes[k]][0] += g * n
                tally[votes[k]][1] += (1 - g) * n
            sums = [sum(t[c] for t in tally.values()) for c in (0, 1)]
            ratio = {v: 0.0 if v == ABSTAIN else math.log(a / sums[0]) - math.log(b / sums[1]) for v, (a, b) in tally.items()}
            scores = [s + ratio[votes[k]] for s, (votes, _) in zip(scores, patterns, strict=True)]
        new = [1 / (1 + math.exp(-max(-500.0, min(500.0, s)))) for s in scores]
        moved = max((abs(a - b) for a, b in zip(new, good, strict=True)), default=0.0)
        good = new
        if moved < 1e-6:
            break
    return good


def _with_verdicts(measured: DataFrame, posterior: dict[str, float] | None, least: float) -> DataFrame:
    """Add base_failed and votes to rows with measures ``m`` and, given a posterior, quality and kept."""
    failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    votes = F.when(F.col("m.n_words") > 0, _votes()).otherwise(F.array(*[F.lit(ABSTAIN)] * len(RULES)))
    voted = measured.withColumn("base_failed", failed).withColumn("votes", F.array_join(votes, ""))
    if posterior is None:
        return voted
    known = F.from_json(F.lit(json.dumps(posterior)), "map<string,double>")
    judged = voted.withColumn("quality", F.element_at(known, F.col("votes")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def _posterior(measured: DataFrame) -> dict[str, float]:
    """How likely texts with each vote pattern of the corpus are good."""
    found = sorted((r["votes"], r["count"]) for r in _with_verdicts(measured, None, 0).groupBy("votes").count().collect())
    good = posterior_of_votes([([int(v) for v in votes], n) for votes, n in found])
    return dict(zip((votes for votes, _ in found), good, strict=True))


def judge_quality(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed, votes, quality and kept.

    Texts with fewer than ``MIN_WORDS`` words, or with more than ``MAX_REPEATED_PERCENT`` % of their
    words in repeated passages, fail outright; null and empty texts are among them. The others stay if
    the votes make them good with a probability of at least ``least``.
    """
    measured = written(documents.select("doc_id", measures(F.col("text").cast("string")).alias("m")), "quality-measures")
    judged = _with_verdicts(measured, _posterior(measured), least)
    return judged.select("doc_id", "m.*", "base_failed", "votes", "quality", "kept")


def keep_good(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """``documents`` without those that the rules reject; all columns kept.

    Texts are measured twice, once for the corpus' votes and once for their own verdict. That costs less
    than moving all texts through a join.
    """
    measured = documents.select(F.struct("*").alias("row"), measures(F.col("text").cast("string")).alias("m"))
    posterior = _posterior(measured.select("m"))
    return _with_verdicts(measured, posterior, least).filter("kept").select("row.*")
