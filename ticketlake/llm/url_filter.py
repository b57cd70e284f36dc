"""URL allow and block lists held in cascades of Bloom filters.

A rule is a host and the beginning of a path, written together (``example.com/en/``). It covers the
host, its subdomains and every path that starts so. A page's url is turned into the keys that a rule
for it could have, and each key is looked up in the list's cascade: level one holds the listed keys,
level two the other keys of the corpus that level one lets through, level three the listed keys that
level two lets through, and so on until none is left. Over the keys of the corpus the answer is
exact, and pages need no join with the list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.storage import named, written

HASHES = 5
BITS_PER_KEY = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit a url, longest first: its host and the domains above it, each with
    the beginnings of its path of the given lengths."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.char_length(path))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda n: F.struct((-F.char_length(d) - n).alias("n"), (-F.char_length(d)).alias("d"), F.concat(d, path.substr(F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def _bit(key: Column, level: int, probe: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(probe)), F.lit(bits))


def bit_table(keys: DataFrame, words: int, level: int = 0) -> DataFrame:
    """A Bloom filter of the column ``key``: one row, ``t``, an array of ``words`` 64-bit words."""
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, k, 64 * words) for k in range(HASHES)])).alias("bit"))
    ones = bits.selectExpr("bit div 64 AS word", "shiftleft(1L, cast(bit % 64 AS int)) AS ones")
    zeros = keys.sparkSession.range(words).selectExpr("id AS word", "0L AS ones")
    table = ones.unionByName(zeros).groupBy("word").agg(F.bit_or("ones").alias("ones"))
    row = table.agg(F.array_sort(F.collect_list(F.struct("word", "ones"))).alias("t")).select(F.transform("t", lambda w: w["ones"]).alias("t"))
    return written(row, "bloom-filter")


def may_hold(table: Column, key: Column, words: int, level: int = 0) -> Column:
    """Whether the Bloom filter in the column ``table`` lets ``key`` pass."""
    passes = F.lit(True)
    for probe in range(HASHES):
        bit = _bit(key, level, probe, 64 * words)
        passes = passes & (F.call_function("getbit", F.get(table, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
    return passes


class BloomCascade:
    """Exact membership of ``listed`` keys among ``universe``, both DataFrames with a column ``key``.

    The filters are bit tables built by aggregation. ``most_keys`` bounds the list, and with it what
    reaches every task (``BITS_PER_KEY`` bits a key); a longer list is refused.
    """

    def __init__(self, name: str, universe: DataFrame, listed: DataFrame, most_keys: int = 20_000_000):
        self.name = name
        self.levels: list[tuple[int, DataFrame]] = []
        inside = listed.select("key").distinct()
        outside = universe.join(inside, "key", "left_anti")
        while count := inside.count():
            if count > most_keys:
                raise ValueError(f"{count} listed keys; at most {most_keys} fit the filter")
            level, words = len(self.levels), math.ceil(count * BITS_PER_KEY / 64)
            self.levels.append((words, bit_table(inside, words, level)))
            passed = self.attach(outside, level).filter(self._passes(F.col("key"), level)).select("key")
            inside, outside = written(passed, "url-cascade"), inside

    def attach(self, df: DataFrame, *levels: int) -> DataFrame:
        """``df`` with the bit tables as columns, which ``contains`` reads."""
        return df.select("*", *[self.levels[k][1].scalar().alias(f"_{self.name}_{k}") for k in levels or range(len(self.levels))])

    def _passes(self, key: Column, level: int) -> Column:
        return may_hold(F.col(f"_{self.name}_{level}"), key, self.levels[level][0], level)

    def contains(self, key: Column) -> Column:
        """Whether ``key`` (of the universe or the list) is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (a column ``url``).

    ``rules`` has ``rule`` (host and path start, such as ``example.com/en/``) and ``verdict`` (allow
    or block). The longest rule that fits decides, of equally long ones that with the longer host;
    a rule in both lists allows. A url that no rule fits, null included, gets ``unlisted`` and a null
    rule. With no rules every url does.
    """
    starts = F.char_length("rule") - F.instr("rule", "/") + 1
    lengths = sorted(r[0] for r in rules.filter(F.instr("rule", "/") > 0).select(starts).distinct().collect())
    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    keys = candidate_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    universe = written(judged.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    lists = {v: BloomCascade(v, universe, rules.filter(F.col("verdict") == v).select(F.col("rule").alias("key"))) for v in ("allow", "block")}
    judged = judged.withColumn("_keys", keys)
    for cascade in lists.values():
        judged = cascade.attach(judged)
    fits = F.filter("_keys", lambda k: lists["allow"].contains(k) | lists["block"].contains(k))
    judged = judged.withColumn("rule", F.get(fits, F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), F.lit(unlisted)).when(lists["allow"].contains(F.col("rule")), "allow").otherwise("block")
    return judged.withColumn("verdict", verdict).select(*[named(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
