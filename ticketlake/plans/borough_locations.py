"""Boroughs for requests that lack one, taken from the nearest request that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.nearest import nearest_points
from ticketlake.schema import UNSPECIFIED_BOROUGH
from ticketlake.sources.tables import read_store
from ticketlake.store import workspace, written

COORDINATE_PATTERN = r"^-?[0-9]{1,9}\z"


def _coordinate(column: str) -> Column:
    return F.when(F.col(column).rlike(COORDINATE_PATTERN), F.col(column).cast("long"))


def _own_wins(counts: Column, borough: Column) -> Column:
    """Whether one request's ``borough`` is the most frequent among the others at its place."""
    others = F.transform(counts, lambda c: F.struct((F.when(c["borough"] == borough, 1).otherwise(0) - c["n"]).alias("rank"), c["borough"].alias("borough")))
    return F.coalesce(F.array_min(F.filter(others, lambda c: c["rank"] < 0))["borough"] == borough, F.lit(False))


def borough_from_location(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The boroughs found, and how often such a finding is right.

    First: each request with coordinates but no known borough, with the borough of the nearest request that has
    one and the distance to it. Of several equally near, the most frequent borough counts, then the first by
    name. Second: for each known borough its requests with coordinates (``requests``), and for how many
    of them the others would have told the same borough (``right``).

    Requests at one place are counted first, so a crowded address is searched for, and found, only once.
    """
    located = fact.select("unique_key", "borough", _coordinate("x_coordinate_state_plane").alias("x"), _coordinate("y_coordinate_state_plane").alias("y"))
    located = located.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    is_known = F.col("borough").isNotNull() & (F.col("borough") != UNSPECIFIED_BOROUGH)
    known = written(located.where(is_known).groupBy("x", "y", "borough").agg(F.count(F.lit(1)).alias("n")), "known-boroughs")
    unknown = located.where(~is_known)

    places = known.groupBy("x", "y").agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", "borough")).alias("counts"))
    alone = places.where(F.col("n") == 1).select("x", "y", F.lit(True).alias("elsewhere"))
    queries = unknown.select("x", "y", F.lit(False).alias("elsewhere")).distinct().unionByName(alone)
    near = nearest_points(queries, known.select("x", "y"))
    at_near = known.select(F.col("x").alias("near_x"), F.col("y").alias("near_y"), F.col("borough").alias("nearest_borough"), "n")
    votes = near.join(at_near, ["near_x", "near_y"]).groupBy("x", "y", "elsewhere", "square_distance", "nearest_borough").agg(F.sum("n").alias("n"))
    winner = F.min_by("nearest_borough", F.struct(-F.col("n"), F.col("nearest_borough"))).alias("nearest_borough")
    found = written(votes.groupBy("x", "y", "elsewhere", "square_distance").agg(winner), "nearest-boroughs")

    answers = found.where(~F.col("elsewhere")).withColumn("distance", F.sqrt("square_distance"))
    rows = unknown.join(answers, ["x", "y"], "left").select("unique_key", "borough", "nearest_borough", "distance")

    shared = places.where(F.col("n") > 1).select("counts", F.inline("counts"))
    shared = shared.select("borough", "n", F.when(_own_wins(F.col("counts"), F.col("borough")), F.col("n")).otherwise(0).alias("right"))
    single = known.join(places.where(F.col("n") == 1).select("x", "y"), ["x", "y"]).join(found.where("elsewhere"), ["x", "y"], "left")
    told = F.when(F.col("nearest_borough") == F.col("borough"), 1).otherwise(0)
    checks = shared.unionByName(single.select("borough", "n", told.alias("right")))
    return rows, checks.groupBy("borough").agg(F.sum("n").alias("requests"), F.sum("right").alias("right"))


def borough_from_location_job(spark: SparkSession, root: str) -> DataFrame:
    """The boroughs found; their accuracy is written beside the other results as ``borough-accuracy``."""
    rows, accuracy = borough_from_location(read_store(spark, root))
    accuracy.write.parquet(workspace(spark, "borough-accuracy"))
    return rows
