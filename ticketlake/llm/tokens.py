"""Token ids of texts, with each distinct part of a batch encoded once and remembered for later batches."""

from __future__ import annotations

import array
import functools
import itertools
import json
import os
import re
import string

import numpy as np
import pyarrow as pa

from ticketlake.llm import words

# Parts that a process remembers, about 200 bytes each.
MOST_KNOWN = 800_000

_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Last bytes of the blanks beyond ASCII, and first bytes of those that take three.
_ENDS_WIDE_BLANK = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_BEGINS_WIDE = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])
# A Latin word with a blank before it and marks after it: the word and the marks are encoded apart. An
# apostrophe is no mark here, as it may begin an ending such as 's.
_MARKS = string.punctuation.replace("'", "")
_PLAIN = re.compile(f"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([{re.escape(_MARKS)}]*)")


def _byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_CHARACTERS = _byte_characters()


def part_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin: at each text, at most runs of blanks, and at marks after a letter.

    Byte-level tokenizers never join a character with blanks after it, so a part has the same ids alone as
    in its text, and they always cut between a letter and a mark. A run of blanks is not cut, so there is no cut after what may be a blank beyond ASCII.
    """
    blank = _BLANK[raw]
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    late = np.flatnonzero(starts[2:] & (raw[1:-1] >= 0x80)) + 2
    wide = (raw[late - 2] == 0xC2) | _BEGINS_WIDE[raw[late - 3]]
    starts[late[wide & _ENDS_WIDE_BLANK[raw[late - 1]]]] = False
    starts[1:] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, adding no special tokens.

    A special token that a text spells out gets its own id, as in any plain call of the tokenizer.
    Byte-level tokenizers take the quick way, part by part; any other encodes whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        split = parts.get("pre_tokenizer") or {}
        # These are found before a text is cut, so texts that hold one are encoded whole.
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        self.by_part = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not parts.get("normalizer")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """The ids of a text that the tokenizer doesn't cut before it looks for tokens."""
        if word not in self.known:
            # Visible ASCII characters stand for themselves.
            characters = word.replace(" ", _CHARACTERS[0x20]) if word.isascii() and word != "\n" else word.encode().decode("latin-1").translate(_CHARACTERS)
            self.known[word] = array.array("I", [t.id for t in self.tokenizer.model.tokenize(characters)]).tobytes()
        return self.known[word]

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, which this process remembers while they keep coming."""
        known, older, others = self.known, self.older, []
        for part in parts:
            if part in known:
                continue
            if (ids := older.get(part)) is not None:
                known[part] = ids
            elif plain := _PLAIN.fullmatch(part):
                known[part] = b"".join([self._word(w) for w in plain.groups() if w])
            else:
                others.append(part)
        known.update(zip(others, self._whole(others), strict=True))
        found = [known[part] for part in parts]
        if len(known) > MOST_KNOWN // 2:
            self.known, self.older = {}, known
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = [t or "" for t in texts]
        quick = [self.by_part and not any(a in t for a in self.added) for t in texts]
        by_part = iter(self._by_part(list(itertools.compress(texts, quick))))
        whole = iter(self._whole([t for t, q in zip(texts, quick, strict=True) if not q]))
        return [next(by_part if q else whole) for q in quick]

    def _by_part(self, texts: list[str]) -> list[bytes]:
        raw, offsets = words.text_bytes(pa.array(texts, pa.large_string()))
        begins = part_starts(raw, offsets)
        parts = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(raw))), pa.py_buffer(raw)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._ids(distinct).__getitem__, parts.indices.to_numpy().tolist()))
        return [b"".join(found[a:b]) for a, b in itertools.pairwise(np.searchsorted(begins, offsets).tolist())]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, kept for all tasks of a worker process."""
    return TextEncoder(path)
