"""Token ids in compressed blocks: a static range asymmetric numeral system with many lanes.

One table of token frequencies serves the whole archive. A block holds whole documents. Its tokens are
dealt in turn to lanes, each with a coder state of its own, and all lanes write 32-bit words to one
stream, so NumPy advances them together. A block stores the states to start from, which makes it a
checkpoint: any block can be decoded without the others. A checksum guards each.

Block: b"RANS", version, number of tokens, of lanes and of words (unsigned 32-bit), the lane states
(64-bit), the words (32-bit) and the CRC-32 of all before it; everything little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm import words
from ticketlake.llm.storage import written
from ticketlake.llm.tokens import encoder
from ticketlake.store import workspace

SCALE_BITS = 20
LOWEST = 1 << 31
BLOCK_TOKENS = 1 << 20
HEADER = struct.Struct("<4sIIII")


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** SCALE_BITS``, at least 1 for every token that occurs."""
    whole, present = 1 << SCALE_BITS, counts > 0
    if not present.any():
        return np.zeros(len(counts), np.int64)
    out = np.where(present, np.maximum(1, counts * (whole / counts.sum())).astype(np.int64), 0)
    while excess := int(out.sum()) - whole:
        if excess < 0:
            out[out.argmax()] -= excess
        else:
            share = np.minimum(out - 1, np.ceil((out - 1) * (excess / max(1, (out[present] - 1).sum()))).astype(np.int64)) * present
            ordered = np.argsort(-share, kind="stable")
            cut = np.minimum(np.cumsum(share[ordered]), excess)
            out[ordered] -= np.diff(cut, prepend=0)
    return out


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> bytes:
    """One block of the token ids."""
    lanes = max(1, min(4096, len(ids) // 256))
    frequency, first = frequencies[ids].astype(np.uint64), (np.cumsum(frequencies) - frequencies)[ids].astype(np.uint64)
    states, out = np.full(lanes, LOWEST, np.uint64), []
    for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        f, c = frequency[start : start + lanes], first[start : start + lanes]
        x = states[: len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // f
        states[: len(f)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * f) + c
    stream = np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")
    body = HEADER.pack(b"RANS", 1, len(ids), lanes, len(stream)) + states.astype("<u8").tobytes() + stream.tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


class Decoder:
    """Decodes blocks that were written with the same frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first = np.cumsum(self.frequencies) - self.frequencies
        self.tokens = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)

    def decode(self, block: bytes) -> np.ndarray:
        """The token ids of a block; a damaged one raises ValueError."""
        magic, version, count, lanes, size = HEADER.unpack_from(block)
        if magic != b"RANS" or version != 1 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
            raise ValueError("damaged token block")
        states = np.frombuffer(block, "<u8", lanes, HEADER.size).copy()
        stream = np.frombuffer(block, "<u4", size, HEADER.size + 8 * lanes).astype(np.uint64)
        ids, at, low = np.empty(count, "<u4"), 0, np.uint64((1 << SCALE_BITS) - 1)
        for start in range(0, count, lanes):
            x = states[: min(lanes, count - start)]
            slot = x & low
            token = self.tokens[slot]
            ids[start : start + len(x)] = token
            x = self.frequencies[token] * (x >> np.uint64(SCALE_BITS)) + slot - self.first[token]
            empty = np.flatnonzero(x < LOWEST)
            x[empty] = (x[empty] << np.uint64(32)) | stream[at : at + len(empty)]
            at += len(empty)
            states[: len(x)] = x
        return ids


def _tokenise(path: str, end_id: int, kind: str):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in words.small_batches(batches, "text"):
            ids = [np.frombuffer(i + end, "<u4").astype(kind).tobytes() for i in encoder(path).encode(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return tokenise


def _count(kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind))
            if len(found) > len(total):
                found, total = total, found
            total[: len(found)] += found
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], names=["token", "count"])

    return count


def _encode(frequencies: np.ndarray, kind: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        docs, held, tokens = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), kind)
            columns = [[part], [number], [docs], [[len(h) // ids.itemsize for h in held]], [encode_block(ids, frequencies)]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["part", "block", "doc_ids", "lengths", "data"])

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                docs.append(doc)
                held.append(ids)
                tokens += len(ids) // np.dtype(kind).itemsize
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    number, docs, held, tokens = number + 1, [], [], 0
        if docs:
            yield block()

    return encode


def _decode(frequencies: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.decode(row["data"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    return decode


def write_archive(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Write the token ids of all documents to ``folder``, in ascending order of doc_id.

    ``folder`` gets ``frequencies`` (the shared table) and ``blocks``: Parquet rows with a part and
    block number in order, the ids and lengths of the block's documents, and its data. ``end_id``
    follows each document. Null texts count as empty; a null doc_id comes first; repeated rows stay.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Two bytes a token where the vocabulary allows, to halve what is stored and moved.
    kind = "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    tokens = written(texts.mapInArrow(_tokenise(tokenizer, end_id, kind), "doc_id long, ids binary"), "archive-tokens", "zstd")
    counts = tokens.select("ids").mapInArrow(_count(kind), "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    # One row for each token of the vocabulary at most.
    found = counts.toArrow()
    table = np.zeros(max([0, *found["token"].to_pylist()]) + 1, np.int64)
    table[found["token"].to_numpy()] = found["count"].to_numpy()
    frequencies = scaled(table)
    rows = [(int(t), int(frequencies[t])) for t in np.flatnonzero(frequencies)]
    documents.sparkSession.createDataFrame(rows, "token long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(_encode(frequencies, kind), "part int, block int, doc_ids array<long>, lengths array<long>, data binary")
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")


def read_archive(spark, folder: str) -> DataFrame:
    """One row per archived document: doc_id, start (tokens of all before it), n_tokens and ids_crc32."""
    found = spark.read.parquet(f"{folder}/frequencies").toArrow()
    frequencies = np.zeros(max([0, *found["token"].to_pylist()]) + 1, np.int64)
    frequencies[found["token"].to_numpy()] = found["frequency"].to_numpy()
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    # Parts are as many as tasks wrote the archive; their sizes are the only thing summed in one place.
    before = parts.select(F.col("part").alias("_part"), (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("_before"))
    within = F.sum("size").over(Window.partitionBy("part").orderBy("block")) - F.col("size")
    starts = sizes.select(F.col("part").alias("_part"), F.col("block").alias("_block"), within.alias("_within")).join(before, "_part")
    documents = blocks.mapInArrow(_decode(frequencies), "part int, block int, doc_id long, place long, n_tokens long, ids_crc32 long")
    placed = documents.join(starts, (F.col("part") == F.col("_part")) & (F.col("block") == F.col("_block")))
    return placed.select("doc_id", (F.col("_before") + F.col("_within") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def round_trip(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``documents`` to an archive under ``spark.checkpoint.dir`` and read it back."""
    folder = workspace(documents.sparkSession, "token-archive")
    write_archive(documents, tokenizer, folder, end_id)
    return read_archive(documents.sparkSession, folder)
