"""Problems that come back: requests about one thing at one address, joined into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.plans.backlog import opened_requests
from ticketlake.sources.tables import read_store

PROBLEM = ("complaint_type", "incident_address", "borough")


def recurring_problems(fact: DataFrame) -> DataFrame:
    """Per complaint type, address and borough with several requests: how often the problem came back.

    An episode is a stretch of time in which at least one of the requests is open; ``repeats`` were filed
    during one. One problem may hold most rows, so equal created times are merged first. Then a row is
    compared with the earlier rows of its day, and with the latest end of all earlier days: one task sees one
    day of a problem, and only one value for each day is followed over the whole problem.
    """
    rows = opened_requests(fact, *PROBLEM).where(F.col("incident_address").isNotNull())
    problem = F.struct(*PROBLEM).alias("problem")
    # No created date lies after the last time that a date text can name, so it stands for "no end".
    end = F.coalesce("closed", F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz"))
    times = (
        rows.select(problem, "created", end.alias("end"), F.col("closed").isNull().alias("endless"))
        .groupBy("problem", "created")
        .agg(F.max("end").alias("end"), F.bool_or("endless").alias("endless"), F.count(F.lit(1)).alias("rows"))
        .withColumn("day", F.col("created").cast("date"))
    )
    before = (Window.unboundedPreceding, -1)
    days = times.groupBy("problem", "day").agg(F.max("end").alias("end"))
    earlier = F.max("end").over(Window.partitionBy("problem").orderBy("day").rowsBetween(*before))
    days = days.select("problem", "day", earlier.alias("earlier"))
    same_day = F.max("end").over(Window.partitionBy("problem", "day").orderBy("created").rowsBetween(*before))
    known = times.join(days, ["problem", "day"]).withColumn("open_until", F.greatest("earlier", same_day))
    starts = F.col("open_until").isNull() | (F.col("created") > F.col("open_until"))
    found = known.withColumn("starts", starts).groupBy("problem").agg(
        F.sum("rows").alias("requests"),
        F.count_if("starts").alias("episodes"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        F.bool_or("endless").alias("still_open"),
    )
    repeats = (F.col("requests") - F.col("episodes")).alias("repeats")
    return found.where(F.col("requests") >= 2).select("problem.*", "requests", "episodes", repeats, "first_created", "last_created", "still_open")


def recurring_problems_job(spark: SparkSession, root: str) -> DataFrame:
    return recurring_problems(read_store(spark, root))
