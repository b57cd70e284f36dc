"""Small made-up documents with the oddities that corpora have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, row string, shard int, `a.b` int"


def odd_documents(n: int = 150, seed: int = 3) -> list[tuple]:
    """Rows with null, empty, very long and repeated texts, null languages and columns named like results."""
    r = random.Random(seed)
    common = ["in the end", "New York", "as well as", "cost, of course", "a b a b a", "über alles", "The\tbig  dog", "x"]
    texts = [" ".join(r.choice(common) + r.choice(["", "", ".", "\n", ";"]) for _ in range(r.randrange(1, 30))) for _ in range(n)]
    texts += [None, "", " \t\n", "...", "x", "x" * 5000, " ".join(common) * 400]
    rows = [(i, t, r.choice(["en", "en", "en", "de", None, "und"]), "own", 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3]]
