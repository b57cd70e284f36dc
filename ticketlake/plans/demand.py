"""Demand reports: requests by month, day and borough, per-capita rates and chi-square tests.

Every report first collapses the fact table to counts per (month or day, borough) with partial
aggregation; populations are a five-row table, broadcast by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import month_label, parse_date_text
from ticketlake.operators.chisquare import chi2_p_value
from ticketlake.operators.dimension import checked_broadcast, with_agency_name
from ticketlake.schema import BOROUGH_POPULATIONS, UNSPECIFIED_BOROUGH
from ticketlake.sources.tables import read_agencies, read_store


def populations(spark: SparkSession) -> DataFrame:
    """The borough population table (borough, population)."""
    return spark.createDataFrame(list(BOROUGH_POPULATIONS.items()), "borough string, population bigint")


def demand_rows(fact: DataFrame) -> DataFrame:
    """Requests with a borough other than exactly 'Unspecified' and a parseable created date: (month, borough)."""
    created = parse_date_text("created_date")
    return fact.where(
        F.col("borough").isNotNull() & (F.col("borough") != UNSPECIFIED_BOROUGH) & F.col("created_date").isNotNull()
    ).select(month_label(created).alias("month"), "borough").where(F.col("month").isNotNull())


def monthly_counts(fact: DataFrame) -> DataFrame:
    """Request count per (month, borough) with at least one qualifying request."""
    return demand_rows(fact).groupBy("month", "borough").agg(F.count(F.lit(1)).alias("requests"))


def monthly_borough_counts(fact: DataFrame, pops: DataFrame) -> DataFrame:
    """Long form of monthly demand: requests, population (NULL if unknown) and per-capita rate.

    A borough without a population keeps its raw count as its rate, so the chart still shows it.
    """
    counts = monthly_counts(fact).join(checked_broadcast(pops), "borough", "left")
    rate = F.col("requests") / F.coalesce(F.col("population"), F.lit(1)).cast("double")
    return counts.select("month", "borough", "requests", "population", rate.alias("per_capita"))


def _column_names(boroughs: list[str]) -> list[str]:
    """A column name for each borough: its own, or with ``_2``, ``_3``... where case alone sets it apart
    from an earlier one or from ``month``."""
    taken, names = {"month"}, []
    for borough in boroughs:
        name, k = borough, 2
        while name.lower() in taken:
            name, k = f"{borough}_{k}", k + 1
        taken.add(name.lower())
        names.append(name)
    return names


def monthly_per_capita(fact: DataFrame, pops: DataFrame, boroughs: list[str] | None = None) -> DataFrame:
    """Month-by-borough matrix of requests per resident (the chart's data), zero-filled, by month.

    Columns are the observed boroughs in ascending order, unless ``boroughs`` names them (which
    saves the discovery pass). Borough names are matched exactly, whatever characters they hold.
    """
    long = monthly_borough_counts(fact, pops)
    if boroughs is None:
        # Finding the columns and filling them both read the small long form; checkpointing it
        # (to the cluster's checkpoint folder) keeps the fact table to a single scan.
        long = long.checkpoint()
        boroughs = [r[0] for r in long.select("borough").distinct().orderBy("borough").collect()]
    cells = [
        F.coalesce(F.max(F.when(F.col("borough") == F.lit(b), F.col("per_capita"))), F.lit(0.0)).alias(name)
        for b, name in zip(boroughs, _column_names(boroughs))
    ]
    months = long.groupBy("month")
    return (months.agg(*cells) if cells else months.agg(F.count("*")).select("month")).orderBy("month")


def requests_per_capita_by_borough(fact: DataFrame, pops: DataFrame) -> DataFrame:
    """Requests per resident for each of the populated boroughs over the whole store, ranked."""
    counts = demand_rows(fact).groupBy("borough").agg(F.count(F.lit(1)).alias("requests"))
    rows = checked_broadcast(pops).join(counts, "borough", "left").select(
        "borough", F.coalesce(F.col("requests"), F.lit(0)).alias("requests"), "population"
    )
    rows = rows.withColumn("per_capita", F.col("requests") / F.col("population").cast("double"))
    # The window spans the populated boroughs only (five rows), so one partition is fine.
    return rows.withColumn("rank", F.rank().over(Window.orderBy(F.col("per_capita").desc())).cast("int"))


def monthly_requests_by_agency(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Request count per created month and agency name (codes sharing a name count together)."""
    per_code = (
        fact.select("agency", month_label(parse_date_text("created_date")).alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month", "agency")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = with_agency_name(per_code, agencies)
    return named.groupBy("month", "agency_name").agg(F.sum("n").alias("requests"))


def daily_request_counts(fact: DataFrame) -> DataFrame:
    """Requests per created calendar day and borough (NULL and 'Unspecified' boroughs included)."""
    day = parse_date_text("created_date").cast("date")
    return (
        fact.select(day.alias("day"), "borough")
        .where(F.col("day").isNotNull())
        .groupBy("day", "borough")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def month_effect_chi_square(fact: DataFrame) -> DataFrame:
    """Goodness-of-fit test of monthly counts against an even spread, with the month that stands out."""
    per_month = demand_rows(fact).groupBy("month").agg(F.count(F.lit(1)).cast("double").alias("o"))
    tot = per_month.agg(F.count(F.lit(1)).alias("k"), F.sum("o").alias("big_n"))
    expected = (tot.select((F.col("big_n") / F.col("k")).alias("e"))).scalar()
    scored = per_month.select(
        "month", "o", ((F.col("o") - expected) ** 2 / expected).alias("term"),
        ((F.col("o") - expected) / F.sqrt(expected)).alias("z"),
    )
    out = scored.agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("term").alias("chi_square"),
        F.min_by("month", F.struct((-F.col("z")).alias("nz"), F.col("month"))).alias("top_month"),
    ).where(F.col("months") > 0)
    out = out.withColumn("dof", F.col("months") - 1)
    return out.select("months", "chi_square", "dof", chi2_p_value(F.col("chi_square"), F.col("dof")).alias("p_value"), "top_month")


def borough_effect_chi_square(fact: DataFrame, pops: DataFrame) -> DataFrame:
    """Test of borough counts against population shares, with the borough that stands out per capita."""
    counts = demand_rows(fact).groupBy("borough").agg(F.count(F.lit(1)).alias("o"))
    rows = checked_broadcast(pops).join(counts, "borough", "left").select(
        "borough", F.coalesce(F.col("o"), F.lit(0)).cast("double").alias("o"), F.col("population").cast("double").alias("pop")
    )
    totals = rows.agg(F.sum("o").alias("big_n"), F.sum("pop").alias("all_pop"))
    share = rows.select(
        "borough", "o", (totals.select("big_n").scalar() * F.col("pop") / totals.select("all_pop").scalar()).alias("e")
    )
    out = share.agg(
        F.sum("o").alias("big_n"),
        F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("chi_square"),
        F.min_by(
            "borough",
            F.struct((-(F.col("o") - F.col("e")) / F.sqrt("e")).alias("nz"), F.col("borough")),
        ).alias("top_borough"),
        (F.count(F.lit(1)) - 1).alias("dof"),
    ).where(F.col("big_n") > 0)
    return out.select("chi_square", "dof", chi2_p_value(F.col("chi_square"), F.col("dof")).alias("p_value"), "top_borough")


def month_borough_independence(fact: DataFrame, pops: DataFrame) -> DataFrame:
    """Chi-square test of independence between created month and populated borough.

    Empty cells contribute their expected count; their sum is N minus the expected counts of the
    observed cells, so the grid of empty cells is never built.
    """
    cells = (
        demand_rows(fact)
        .join(F.broadcast(pops.select("borough")), "borough", "left_semi")
        .groupBy("month", "borough")
        .agg(F.count(F.lit(1)).cast("double").alias("o"))
    )
    by_month = cells.groupBy("month").agg(F.sum("o").alias("r"))
    by_borough = cells.groupBy("borough").agg(F.sum("o").alias("c"))
    big_n = cells.agg(F.sum("o")).scalar()
    scored = (
        cells.join(by_month, "month")
        .join(by_borough, "borough")
        .withColumn("e", F.col("r") * F.col("c") / big_n)
    )
    out = scored.agg(
        F.sum("o").alias("big_n"),
        F.count_distinct("month").alias("months"),
        F.count_distinct("borough").alias("boroughs"),
        F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("observed_part"),
        F.sum("e").alias("observed_expected"),
    ).where(F.col("big_n") > 0)
    out = out.select(
        "months",
        "boroughs",
        (F.col("observed_part") + (F.col("big_n") - F.col("observed_expected"))).alias("chi_square"),
        ((F.col("months") - 1) * (F.col("boroughs") - 1)).alias("dof"),
    )
    return out.select("months", "boroughs", "chi_square", "dof", chi2_p_value(F.col("chi_square"), F.col("dof")).alias("p_value"))


def monthly_borough_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_borough_counts(read_store(spark, root), populations(spark))


def monthly_per_capita_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_per_capita(read_store(spark, root), populations(spark))


def requests_per_capita_by_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return requests_per_capita_by_borough(read_store(spark, root), populations(spark))


def monthly_requests_by_agency_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_requests_by_agency(read_store(spark, root), read_agencies(spark, root))


def daily_request_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_request_counts(read_store(spark, root))


def month_effect_chi_square_job(spark: SparkSession, root: str) -> DataFrame:
    return month_effect_chi_square(read_store(spark, root))


def borough_effect_chi_square_job(spark: SparkSession, root: str) -> DataFrame:
    return borough_effect_chi_square(read_store(spark, root), populations(spark))


def month_borough_independence_job(spark: SparkSession, root: str) -> DataFrame:
    return month_borough_independence(read_store(spark, root), populations(spark))
