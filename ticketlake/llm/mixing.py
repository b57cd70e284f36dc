"""Mix sources to target weights by pivotal rounding of document copies.

Every document of a source should appear ``target / source size`` times. The whole part of that
number is certain; the fraction is settled by pivotal rounding: two documents meet, a random amount
of word mass moves from one to the other so that the expected words stay the same, and one of the
two becomes certain. The other goes on to meet the next. Blocks of documents run this in parallel,
and the one open document of each block moves up a tree of blocks until one is left per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.storage import written

WORDS = r"[^\x20\x09-\x0D]+"
# Documents that meet in one block: 2 ** BLOCK_BITS on average.
BLOCK_BITS = 6


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, sorted by name with null last, the weights in turn.

    ``sizes`` has one row per source, so the single sorted sequence stays small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` words shared by weight, no source above ``most`` times its size.

    What a full source can't take is shared again by weight among the others. The level (words for
    each unit of weight) rises until the targets add up; each step is one sum over the sources.
    """
    cap = F.col("source_size") * float(most)
    level = 0.0
    while True:
        full = cap <= F.col("weight") * level
        taken, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            level = math.inf
            break
        if (up := (total - (taken or 0.0)) / free) <= level:
            break
        level = up
    share = cap if level == math.inf else F.least(cap, F.col("weight") * level)
    return sources.withColumn("target", share.cast("double"))


def _settle(units: DataFrame, bits: int, seed: int) -> DataFrame:
    """Let the documents of each block meet in turn; one row per block: ``open`` and ``settled``."""
    # a is the document still open, x the next one. up and down are the words that can move to a or
    # to x before one of them is certain; choosing up with probability down / (up + down) keeps the
    # expected words of both.
    meet = f"""
      aggregate(
        slice(members, 2, size(members)),
        struct(members[0] AS a, slice(array(struct(members[0].key AS key, members[0].mass AS mass, true AS chosen)), 1, 0) AS done),
        (s, x) -> transform(array(struct(
            s.a AS a, x AS x, s.done AS done,
            s.a.mass * (1 - s.a.p) AS a_room, x.mass * x.p AS x_has,
            s.a.mass * s.a.p AS a_has, x.mass * (1 - x.p) AS x_room,
            pmod(xxhash64(s.a.key, x.key, {seed}), 1000003) / 1000003D AS u)),
          m -> CASE
            WHEN m.u * (least(m.a_room, m.x_has) + least(m.a_has, m.x_room)) < least(m.a_has, m.x_room) THEN
              CASE WHEN m.a_room <= m.x_has
                THEN struct(struct(m.x.key AS key, m.x.mass AS mass, greatest(0D, m.x.p - m.a_room / m.x.mass) AS p) AS a,
                            concat(m.done, array(struct(m.a.key AS key, m.a.mass AS mass, true AS chosen))) AS done)
                ELSE struct(struct(m.a.key AS key, m.a.mass AS mass, least(1D, m.a.p + m.x_has / m.a.mass) AS p) AS a,
                            concat(m.done, array(struct(m.x.key AS key, m.x.mass AS mass, false AS chosen))) AS done) END
            ELSE
              CASE WHEN m.a_has <= m.x_room
                THEN struct(struct(m.x.key AS key, m.x.mass AS mass, least(1D, m.x.p + m.a_has / m.x.mass) AS p) AS a,
                            concat(m.done, array(struct(m.a.key AS key, m.a.mass AS mass, false AS chosen))) AS done)
                ELSE struct(struct(m.a.key AS key, m.a.mass AS mass, greatest(0D, m.a.p - m.x_room / m.a.mass) AS p) AS a,
                            concat(m.done, array(struct(m.x.key AS key, m.x.mass AS mass, true AS chosen))) AS done) END
          END)[0])
    """
    block = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    return (
        units.groupBy("source", block.alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("key", "mass", "p"))).alias("members"))
        .select("source", F.expr(meet).alias("s"))
        .select("source", F.col("s.a").alias("open"), F.col("s.done").alias("settled"))
    )


def _even_out(settled: DataFrame, last: DataFrame) -> DataFrame:
    """Keys of the chosen documents, after making up for the rounding of each source's last one.

    That rounding takes up to half a document too much or too little; reversing the decision on the
    one other document whose size is closest to the difference leaves far less.
    """
    off = last.select(F.col("source").alias("_source"), ((F.col("p") - F.col("chosen").cast("double")) * F.col("mass")).alias("_short"))
    left = F.abs(F.col("mass") - F.abs("_short"))
    reversed_ = (
        settled.join(off, F.col("source").eqNullSafe(F.col("_source")))
        .filter((F.col("chosen") == (F.col("_short") < 0)) & (left < F.abs("_short")))
        .groupBy("source")
        .agg(F.min(F.struct(left.alias("left"), "key")).alias("m"))
        .select(F.col("m.key").alias("_reversed"))
    )
    decided = settled.join(reversed_, F.col("key") == F.col("_reversed"), "left")
    return (
        decided.select("key", (F.col("chosen") != F.col("_reversed").isNotNull()).alias("chosen"))
        .unionByName(last.select("key", "chosen"))
        .filter("chosen")
        .select(F.col("key").alias("_picked"))
    )


def mix(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` (how often the mix takes a document) and ``taken`` (its words in the mix).

    ``documents`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source``,
    ``source_size`` and ``target``. The words taken from a source differ from its target by half a
    document at most, and by far less where it has many. The choice depends on ``seed`` and the rows alone, so reruns agree. Repeated
    rows (same id, source and size) share one decision. Empty documents cost no words; their copies
    are the expected number rounded by their own hash. Null ids and sources are values like others.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate"))
    key = F.xxhash64(F.col("doc_id"), F.col("source"), F.col("size"), F.lit(seed))
    rated = documents.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rated = rated.withColumn("_key", key).withColumn("_whole", F.floor("_rate")).withColumn("_part", F.col("_rate") - F.floor("_rate"))

    units = (
        rated.filter((F.col("_part") > 0) & (F.col("size") > 0))
        .groupBy("source", F.col("_key").alias("key"))
        .agg(F.sum("size").cast("double").alias("mass"), F.first("_part").alias("p"))
    )
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, largest))) - BLOCK_BITS)
    chosen = None
    while True:
        level = written(_settle(units, bits, seed), "mix-level")
        settled = level.select("source", F.explode("settled").alias("d")).select("source", "d.key", "d.mass", "d.chosen")
        chosen = settled if chosen is None else chosen.unionByName(settled)
        if bits == 0:
            break
        units = level.select("source", "open.key", "open.mass", "open.p")
        bits = max(0, bits - BLOCK_BITS)
    last = level.select("source", "open.key", "open.mass", (F.col("open.p") >= 0.5).alias("chosen"), "open.p")
    picked = _even_out(chosen, last)

    own_draw = F.pmod(F.col("_key"), F.lit(1000003)) / 1000003.0 < F.col("_part")
    extra = F.when(F.col("size") > 0, F.col("_picked").isNotNull()).otherwise(own_draw).cast("long")
    return (
        rated.join(picked, F.col("_key") == F.col("_picked"), "left")
        .withColumn("copies", F.col("_whole") + extra)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_key", "_whole", "_part", "_rate", "_picked")
    )


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Mix ``documents`` so that the sources weigh ``weights`` in turn and hold ``share`` of all words.

    Returns every column of ``documents`` as a struct ``row``, with doc_id, source, size,
    source_size, target, copies and taken. An empty table gives an empty result.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    sizes = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    targets = written(share_out(cyclic_weights(sizes, weights), share * total, most), "source-targets")
    return mix(sized, targets)


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document of a ``mix_sources`` result as often as it was taken."""
    taken = mixed.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("row.*")
