"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.storage import written


def _hook(edges: DataFrame, smaller: bool) -> DataFrame:
    """Hang neighbours on the least node next to ``u``: the smaller ones, or else the larger ones."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if smaller:
        down = both.filter("v < u")
        hung = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.unionByName(least.select("u", F.col("m").alias("v")))
    else:
        hung = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every node in ``edges`` (``u``, ``v``).

    Alternates two steps that hang nodes on ever smaller ones until each component is a star around
    its least node. No node's neighbours are gathered in one place: minima combine before the
    shuffle, and joins of a busy node can be split. Loops and nulls are left out.
    """
    edges = written(edges.select("u", "v").filter("u <> v").distinct(), "components")
    before = None
    while True:
        edges = written(_hook(_hook(edges, smaller=False), smaller=True), "components")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
