"""Addresses that are probably one address spelled in two ways.

Texts within two edits of each other share one of three segments: two edits can't touch all three. So each
text is filed under its segments, and looked up by the pieces of the same length that lie where a partner's
segment can be. Only texts that meet there are compared in full, and no pair within two edits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.tables import read_store

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1


def _piece(text: str, length: Column, segment: int, shift: int) -> Column:
    """The piece of ``text`` at the place of a segment of a text with ``length`` characters, moved by ``shift``.

    It carries the length and segment it stands for. Null where it would reach beyond the text.
    """
    start = F.floor(length * segment / SEGMENTS)
    size = F.floor(length * (segment + 1) / SEGMENTS) - start
    inside = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.length(text))
    piece = F.substring(F.col(text), (start + shift + 1).cast("int"), size.cast("int"))
    return F.when(inside, F.struct(length.alias("length"), F.lit(segment).alias("segment"), piece.alias("piece")))


def _pieces_of_shorter(text: str) -> Column:
    """Pieces of ``text`` that may be a segment of an equally long or shorter partner.

    With a partner that is ``less`` characters shorter, an untouched segment moves by few places: the edits
    before it and those after it have to fit into the allowed number together.
    """
    shifts = ((less, shift) for less in range(MAX_EDITS + 1) for shift in range(-((MAX_EDITS - less) // 2), (MAX_EDITS + less) // 2 + 1))
    pieces = [_piece(text, F.length(text) - less, segment, shift) for less, shift in shifts for segment in range(SEGMENTS)]
    return F.array_distinct(F.array_compact(F.array(*pieces)))


def address_variants(fact: DataFrame) -> DataFrame:
    """Pairs of stored addresses of one zip with the same digits and at most two edits between them.

    Compared are upper-case texts with single spaces. ``edits`` is 0 when only case or spaces differ. Both
    addresses come as stored, with the number of their requests.
    """
    known = fact.where(F.col("incident_zip").isNotNull() & F.col("incident_address").isNotNull())
    counts = known.groupBy("incident_zip", "incident_address").agg(F.count(F.lit(1)).alias("requests"))
    text = F.upper(F.trim(F.regexp_replace("incident_address", " +", " ")))
    texts = counts.withColumn("text", text).withColumn("digits", F.regexp_replace("text", "[^0-9]", ""))

    own = F.array(*[_piece("text", F.length("text"), segment, 0) for segment in range(SEGMENTS)])
    side = F.struct(F.col("incident_address").alias("address"), "requests", "text")
    filed = texts.select("incident_zip", "digits", side.alias("a"), F.explode(own).alias("key"))
    asked = texts.select("incident_zip", "digits", side.alias("b"), F.explode(_pieces_of_shorter("text")).alias("key"))
    # Both sides are many times as large as the table they come from, so neither is one to broadcast.
    met = filed.hint("merge").join(asked, ["incident_zip", "digits", "key"])
    # Equally long texts meet from both sides.
    once = (F.length("a.text") < F.length("b.text")) | (F.col("a.address") < F.col("b.address"))
    near = met.where(once).withColumn("edits", F.levenshtein("a.text", "b.text", MAX_EDITS)).where(F.col("edits") >= 0)
    first, second = F.least("a", "b"), F.greatest("a", "b")
    pairs = near.select("incident_zip", first.alias("first"), second.alias("second"), "edits").distinct()
    return pairs.select(
        "incident_zip",
        F.col("first.address").alias("address_1"),
        F.col("second.address").alias("address_2"),
        "edits",
        F.col("first.requests").alias("requests_1"),
        F.col("second.requests").alias("requests_2"),
    )


def address_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return address_variants(read_store(spark, root))
