"""Exact nearest neighbours on a plane of whole coordinates, searched from large grid cells to small ones.

Most queries have a point in their own small cell. Its distance bounds their search from the start, so only the
few lonely ones begin with large cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.store import written

# Each level splits a cell into 8 x 8.
STEP = 3

# The search begins with the smallest cells that hold so many different points on average.
POINTS_PER_CELL = 4


def _square_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _gap(cell: Column, at: Column, side: int) -> Column:
    """How far ``at`` lies outside a cell, along one axis."""
    return F.greatest(cell * side - at, at - cell * side - (side - 1), F.lit(0))


def _cells(points: DataFrame, level: int) -> DataFrame:
    """Occupied cells with sides of 2^level, each with its first and last point."""
    point = F.struct("x", "y")
    cell = [F.shiftright(c, level).alias(f"cell_{c}") for c in ("x", "y")]
    return points.groupBy(*cell).agg(F.min(point).alias("first"), F.max(point).alias("last"))


def _found() -> Column:
    """Square distance to the nearer one of a cell's two known points that count; null without any."""
    at_own_place = lambda p: F.col("elsewhere") & (F.col(f"{p}.x") == F.col("x")) & (F.col(f"{p}.y") == F.col("y"))
    return F.least(*[F.when(~at_own_place(p), _square_distance(F.col(f"{p}.x") - F.col("x"), F.col(f"{p}.y") - F.col("y"))) for p in ("first", "last")])


def _first_level(points: DataFrame, top: int) -> int:
    """The smallest cells with ``POINTS_PER_CELL`` different points on average; ``top`` if there are none."""
    cell = lambda level: F.struct(*[F.shiftright(c, level) for c in ("x", "y")])
    occupied = points.agg(*[F.approx_count_distinct(cell(level)).alias(f"n{level}") for level in range(top + 1)]).first()
    return next((level for level in range(1, top) if occupied[0] >= POINTS_PER_CELL * occupied[level]), top)


def _within_reach(near: DataFrame, level: int) -> DataFrame:
    """Each query of ``near`` with all cells that may hold a point as near as its ``known`` one."""
    reach = F.ceil(F.sqrt("known")) + 1
    for c in ("x", "y"):
        near = near.select("*", F.explode(F.sequence(*[F.shiftright(at, level) for at in (F.col(c) - reach, F.col(c) + reach)])).alias(f"cell_{c}"))
    return near.where(_square_distance(*[_gap(F.col(f"cell_{c}"), F.col(c), 1 << level) for c in ("x", "y")]) <= F.col("known"))


def nearest_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """For each query, all nearest ``points``: the query's columns, ``near_x``, ``near_y``, ``square_distance``.

    ``points`` has ``x`` and ``y``, longs of at most nine digits; ``queries``, which holds each row once, also has
    ``elsewhere``: whether a point at the query's own place doesn't count. A query without any point is left out.

    A cell stays in a query's search while it may hold a nearer point than the nearest one already known: of
    each cell two real points are known. So few cells are left for a query at every level, wherever it lies,
    and no query is compared with all points of a crowded cell.
    """
    extent = points.agg(*[F.max(c) - F.min(c) for c in ("x", "y")]).first()
    if extent[0] is None:
        return queries.select("*", *[F.lit(None).cast("long").alias(c) for c in ("near_x", "near_y", "square_distance")]).limit(0)
    top = max(extent).bit_length()
    first = _first_level(points, top)
    top = first - (first - top) // STEP * STEP

    waiting, near = queries, {}
    for level in range(first, top, STEP):
        own_cell = [F.shiftright(c, level).alias(f"cell_{c}") for c in ("x", "y")]
        tried = waiting.select("*", *own_cell).join(_cells(points, level), ["cell_x", "cell_y"], "left")
        tried = written(tried.select(*queries.columns, _found().alias("known")), "points-nearby")
        near[level], waiting = tried.where(F.col("known").isNotNull()), tried.where(F.col("known").isNull()).select(*queries.columns)

    # Points no further apart than a cell's side lie in at most four cells.
    start = _cells(points, top).agg(F.collect_list(F.struct("cell_x", "cell_y"))).scalar()
    search = waiting.withColumn("known", F.lit(None).cast("long")).select("*", F.inline(start))
    above = top
    for level in [*range(top - STEP, 0, -STEP), 0]:
        if above in near:
            search = search.unionByName(_within_reach(near[above], above))
        cells = _cells(points, level).withColumnsRenamed({"cell_x": "child_x", "cell_y": "child_y"})
        up = above - level
        inside = (F.shiftright("child_x", up) == F.col("cell_x")) & (F.shiftright("child_y", up) == F.col("cell_y"))
        gaps = [_gap(F.col(f"child_{c}"), F.col(c), 1 << level) for c in ("x", "y")]
        search = search.join(cells, inside).withColumns({"least": _square_distance(*gaps), "found": _found()})
        # A cell with only the query's own place has nothing to find.
        search = search.where(F.col("found").isNotNull() & (F.col("known").isNull() | (F.col("least") <= F.col("known"))))
        # The join left the rows of a cell together, so what another part of it rules out isn't moved.
        for known_to in ([*queries.columns, "cell_x", "cell_y"], queries.columns):
            search = search.withColumn("known", F.min("found").over(Window.partitionBy(*known_to))).where(F.col("least") <= F.col("known"))
        search = search.select(*queries.columns, "known", F.col("child_x").alias("cell_x"), F.col("child_y").alias("cell_y"))
        above = level
    return search.withColumnsRenamed({"cell_x": "near_x", "cell_y": "near_y", "known": "square_distance"})
