"""Counts that describe a text: words, symbols, repeats, capitals and so on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.llm import words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_digits", "n_marks", "n_twins",
)
BLANK = " \t\n\x0b\x0c\r"


def _duplicate_lines(text: str | None) -> int:
    """Lines holding a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the words inside windows of REPEAT_WINDOW words that the text has twice or more."""
    found, first = words.windows(hashes, offsets, REPEAT_WINDOW)
    text = np.searchsorted(offsets, first, "right") - 1
    own = words.mixed(found + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, first[twice], 1)
    np.add.at(edges, first[twice] + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return covered[offsets[1:]] - covered[offsets[:-1]]


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def measures_of(column: pa.Array) -> dict[str, np.ndarray]:
    """Every measure of each text in a string column; null counts as empty."""
    raw, offsets = words.text_bytes(column)
    hashes, at = words.word_hashes(column, lower=False)
    blank, capital = words._BLANKS[raw], (raw >= 65) & (raw <= 90)
    twins = np.zeros(len(hashes), dtype=bool)
    twins[1:] = hashes[1:] == hashes[:-1]
    twins[at[:-1][at[:-1] < len(hashes)]] = False
    return {
        "n_words": np.diff(at),
        "word_chars": _count(~blank & ((raw & 0xC0) != 0x80), offsets),
        "n_symbols": _count(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": np.array([_duplicate_lines(t) for t in column.to_pylist()], dtype=np.int64),
        "n_repeat_words": _repeated_words(hashes, at),
        "n_lines": _count(raw == 10, offsets) + 1,
        "n_letters": _count(capital | ((raw >= 97) & (raw <= 122)) | (raw >= 0xC0), offsets),
        "n_capitals": _count(capital, offsets),
        "n_digits": _count((raw >= 48) & (raw <= 57), offsets),
        "n_marks": _count((raw == 33) | (raw == 63), offsets),
        "n_twins": _count(twins, at),
    }


def _measure(text: pa.Array) -> pa.Array:
    batches = words.small_batches(iter([pa.RecordBatch.from_arrays([text], names=["text"])]), "text")
    found = [measures_of(batch["text"]) for batch in batches]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([f[k] for f in found] or [[]]).astype(np.int64)) for k in MEASURES], names=list(MEASURES)
    )


def measures(text: Column) -> Column:
    """The measures of each text as a struct column."""
    return F.arrow_udf(_measure, "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")(text)
