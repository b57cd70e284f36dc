"""Words of texts as 64-bit hashes, computed for whole Arrow batches at once.

A word is a run of bytes that are no separators. Its hash comes from prefix sums of a polynomial over
its bytes, so a batch needs a few NumPy passes and no loop over words. Texts are handled in pieces
of about ``PIECE`` bytes cut between words, which bounds memory for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(int(_BASE), n), _powers(pow(int(_BASE), -1, 2**64), n)
        return cls.up, cls.down


# A random value for each byte, one table as written and one that reads A-Z as a-z.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its values; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _pieces(raw: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE bytes that end between words or between texts."""
    start, end = 0, len(raw)
    while start < end:
        stop = min(start + PIECE, end)
        if stop < end:
            later = offsets[np.searchsorted(offsets, start + 1) :]
            texts = later[: np.searchsorted(later, stop, "right")]
            if len(texts):
                stop = int(texts[-1])
            else:
                limit = int(later[0])
                while stop < limit and not separator[raw[stop]]:
                    stop += 1
        yield start, stop
        start = stop


def word_hashes(column: pa.Array, lower: bool = True, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the offsets of each value's words.

    Words are runs of non-blank characters (blanks are space and U+0009 to U+000D), or of letters
    with ``letters`` (every non-ASCII character counts as one). ``lower`` reads A-Z as a-z.
    """
    raw, offsets = text_bytes(column)
    separator = ~_LETTERS if letters else _BLANKS
    values = _BYTES_LOWER if lower else _BYTES
    found, places = [], []
    for start, stop in _pieces(raw, offsets, separator):
        piece = raw[start:stop]
        inside = np.zeros(len(piece) + 2, dtype=bool)
        np.logical_not(separator[piece], out=inside[1:-1])
        first = inside[1:-1] & ~inside[:-2]
        cuts = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, stop)] - start
        first[cuts] = inside[1:-1][cuts]
        last = inside[1:-1] & ~inside[2:]
        before = cuts[cuts > 0] - 1
        last[before] = inside[1:-1][before]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _Powers.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        found.append(mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64)))
        places.append(begins + start)
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    at = np.concatenate(places) if places else np.zeros(0, np.int64)
    return hashes, np.searchsorted(at, offsets)


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words within one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = hashes[:n].copy()
    for k in range(1, width):
        h = h * _BASE + hashes[k : k + n]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(text[:n] == text[width - 1 :])
    return mixed(h[whole]), whole


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, ascending, and the offsets of the sets.

    A text with fewer words has all of them as its one shingle; a text without words has none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, counts > 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(width - 1):
        has = counts[short] > k
        whole[has] = whole[has] * _BASE + hashes[offsets[short[has]] + k]
    shingles, is_window = np.empty(ends[-1], dtype=np.uint64), np.ones(ends[-1], dtype=bool)
    is_window[ends[short]] = False
    shingles[ends[short]] = mixed(whole + counts[short].astype(np.uint64))
    shingles[is_window] = windows(hashes, offsets, width)[0]
    for start, stop in zip(ends[:-1], ends[1:], strict=True):
        shingles[start:stop].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[ends[:-1][sizes > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[ends]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``most`` bytes, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
