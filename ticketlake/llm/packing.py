"""Pack tokenised documents into training sequences of a fixed length.

Each sequence is a bin with three capacities: tokens, documents and attention cost (the sum of squared
lengths, as each document attends to itself). Pieces go, longest first, into the bin that they leave
with the smallest remainder, each capacity weighed by how much of it all pieces need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm import words
from ticketlake.llm.storage import written
from ticketlake.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces that one task packs on average. More would save next to nothing: a task wastes a bin or two.
GROUP_PIECES = 10_000


def _cut(path: str, end_id: int, length: int):
    """A function that turns documents into pieces of at most ``length`` tokens, the first one shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in words.small_batches(batches, "text"):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(path).encode(batch["text"].to_pylist()), strict=True):
                ids += end
                count = len(ids) // 4
                edges = [0, *range(count % length or length, count + 1, length)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def best_fit(lengths: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """The bin of each piece. ``capacity`` holds the most tokens, documents and attention cost of a bin."""
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacity
    weights = needs.sum(axis=0) / max(needs.sum(), 1e-12)
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), dtype=np.int64)
    room, name, used, made = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0
    smallest = needs.min(axis=0) if len(needs) else np.zeros(3)
    for item in order:
        need = needs[item]
        left = room[:used] - need
        rest = np.where((left >= -1e-12).all(axis=1), (left * left) @ weights, np.inf)
        best = int(rest.argmin()) if used else -1
        if used and rest[best] < np.inf:
            room[best] = left[best]
        else:
            if used == len(room):
                room, name = np.concatenate([room, room]), np.concatenate([name, name])
            best, room[used], name[used] = used, 1 - need, made
            used, made = used + 1, made + 1
        bins[item] = name[best]
        if (room[best] < smallest - 1e-12).any():
            used -= 1
            room[best], name[best] = room[used], name[used]
    return bins


def _pack(capacity: np.ndarray):
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group["length"].to_numpy()
        bins = best_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        new = np.concatenate([[True], np.diff(bins[order]) > 0])
        begins = ends - lengths[order]
        offsets = begins - np.repeat(begins[new], np.diff(np.append(np.flatnonzero(new), len(new))))
        sequence = (group["group"].to_numpy()[0] << 32) + bins[order]
        packed = group.take(pa.array(order)).drop_columns(["group"])
        return packed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    return pack


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048, most_documents: int | None = None, most_attention: int | None = None
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``end_id`` follows each document. Only documents longer than ``length`` are cut, and all but the
    first of their pieces fill a sequence. A sequence holds at most ``most_documents`` pieces and
    ``most_attention`` as the sum of their squared lengths (default: no limit but ``length``). Null and
    empty texts are a piece of one token. Repeated rows are packed as often as they come.
    """
    capacity = np.array([length, most_documents or length, most_attention or length * length], dtype=np.float64)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = written(texts.mapInArrow(_cut(tokenizer, end_id, length), PIECES), "packing-pieces")
    # Pieces that fill a sequence need no packing; their ids are negative, so they meet no other.
    full = pieces.filter(F.col("length") == length).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.filter(F.col("length") < length)
    groups = rest.count() // GROUP_PIECES + 1
    dealt = rest.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32", F.spark_partition_id()), F.lit(groups)))
    return full.unionByName(dealt.groupBy("group").applyInArrow(_pack(capacity), PIECES + ", sequence_id long, offset long"))
