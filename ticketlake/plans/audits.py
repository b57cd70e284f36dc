"""Status audits and backlog reports per agency.

Each report reads the fact table once: rows collapse to counts per (agency code, status facts) with
partial aggregation, so a hot agency costs no more than any other. The per-code totals come from
the same small aggregate, and only then is the dimension joined and the codes regrouped by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import (
    closed_date_label,
    closed_label,
    days_between,
    is_mismatch,
    is_not_closed,
    parse_date_text,
    percent_as_text,
    percent_of_total,
    resolved_label,
)
from ticketlake.operators.dimension import with_agency_name
from ticketlake.sources.tables import read_agencies, read_store


def agency_totals(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Request count per agency code over the whole fact table (NULL code is one value), as a double,
    with the dimension's name for the code."""
    counts = fact.groupBy("agency").agg(F.count(F.lit(1)).cast("double").alias("total_count_by_agency"))
    return with_agency_name(counts, agencies).select("agency", "agency_name", "total_count_by_agency")


def with_code_totals(per_code: DataFrame) -> DataFrame:
    """Add each code's total over all its groups; a NULL code never gets a total."""
    total = F.sum("n").over(Window.partitionBy("agency")).cast("double")
    return per_code.withColumn("total", F.when(F.col("agency").isNotNull(), total))


def regroup_by_agency_name(per_code: DataFrame, agencies: DataFrame, labels: list[str]) -> DataFrame:
    """Regroup per-code counts by agency name; codes sharing a name count together, largest total."""
    named = with_agency_name(per_code, agencies)
    out = named.groupBy("agency_name", *labels).agg(
        F.sum("n").alias("Count"), F.max("total").alias("total_count_by_agency")
    )
    return out.withColumn(
        "percent_of_total_count", percent_of_total("Count", "total_count_by_agency")
    ).select("agency_name", *labels, "Count", "total_count_by_agency", "percent_of_total_count")


def status_date_audit(fact: DataFrame, agencies: DataFrame, date_col: str, label: str, label_fn) -> DataFrame:
    """Per agency name: requests whose status disagrees with the presence of ``date_col``.

    One aggregation per agency code counts both kinds of disagreement and the code's total, so the
    fact table's partial counts shuffle once; the two kinds then become labelled rows.
    """
    status, date = F.col("status"), F.col(date_col)
    closed = status == F.lit("Closed")
    per_code = fact.groupBy("agency").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(closed & date.isNull()).alias("closed_without"),
        F.count_if(status.isNotNull() & ~closed & date.isNotNull()).alias("open_with"),
    )
    kinds = F.array(
        F.struct(F.lit("Closed").alias("status_closed"), label_fn(F.lit(None)).alias(label), F.col("closed_without").alias("n")),
        F.struct(F.lit("Not Closed").alias("status_closed"), label_fn(F.lit("x")).alias(label), F.col("open_with").alias("n")),
    )
    total = F.when(F.col("agency").isNotNull(), F.col("all_rows").cast("double")).alias("total")
    labelled = per_code.select("agency", total, F.inline(kinds)).where(F.col("n") > 0)
    return regroup_by_agency_name(labelled, agencies, ["status_closed", label])


def resolution_audit(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: requests closed without a resolution date, or resolved while not closed."""
    return status_date_audit(fact, agencies, "resolution_action_updated_date", "Resolved", resolved_label)


def closed_date_audit(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name: requests closed without a closed date, or not closed yet carrying one."""
    return status_date_audit(fact, agencies, "closed_date", "closed_date_present", closed_date_label)


def backlog_by_status(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency name and status (as stored): count and share of requests that are not closed."""
    per_code = with_code_totals(fact.groupBy("agency", "status").agg(F.count(F.lit(1)).alias("n")))
    return regroup_by_agency_name(per_code.where(is_not_closed("status")), agencies, ["status"])


def backlog_by_status_text(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """The backlog report with the share as fixed six-decimal text, for printed reports."""
    out = backlog_by_status(fact, agencies)
    return out.withColumn("percent_of_total_count", percent_as_text("percent_of_total_count"))


def _mismatch_requests(fact: DataFrame, agencies: DataFrame, date_col: str, label: str, label_fn) -> DataFrame:
    rows = fact.where(is_mismatch("status", date_col)).select("unique_key", "agency", "status", date_col)
    return with_agency_name(rows, agencies).select(
        "unique_key",
        "agency",
        "agency_name",
        "status",
        date_col,
        closed_label("status").alias("status_closed"),
        label_fn(date_col).alias(label),
    )


def resolution_mismatch_requests(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Work list of requests whose status disagrees with the presence of a resolution date."""
    return _mismatch_requests(fact, agencies, "resolution_action_updated_date", "Resolved", resolved_label)


def closed_date_mismatch_requests(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Work list of requests whose status disagrees with the presence of a closed date."""
    return _mismatch_requests(fact, agencies, "closed_date", "closed_date_present", closed_date_label)


def open_request_list(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Every request not exactly 'Closed' (NULL status excluded), with agency name and date texts."""
    rows = fact.where(is_not_closed("status")).select(
        "unique_key", "agency", "status", "created_date", "closed_date", "resolution_action_updated_date"
    )
    return with_agency_name(rows, agencies).select(
        "unique_key",
        "agency",
        "agency_name",
        "status",
        "created_date",
        "closed_date",
        "resolution_action_updated_date",
    )


def request_state_labels(fact: DataFrame) -> DataFrame:
    """Per request, the three labels the audits use; none is ever NULL."""
    return fact.select(
        "unique_key",
        "status",
        closed_label("status").alias("status_closed"),
        resolved_label("resolution_action_updated_date").alias("Resolved"),
        closed_date_label("closed_date").alias("closed_date_present"),
    )


def agency_scorecard(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row per non-NULL agency code: volume, backlog, both audits and untrimmed mean days to close."""
    days = days_between(parse_date_text("created_date"), parse_date_text("closed_date"))
    rows = fact.where(F.col("agency").isNotNull()).select(
        "agency",
        is_not_closed("status").alias("open"),
        is_mismatch("status", "resolution_action_updated_date").alias("res_mm"),
        is_mismatch("status", "closed_date").alias("closed_mm"),
        F.when(days >= 0, days).alias("days"),
    )
    per_code = rows.groupBy("agency").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("open")).alias("not_closed"),
        F.count_if(F.col("res_mm")).alias("resolution_mismatch"),
        F.count_if(F.col("closed_mm")).alias("closed_date_mismatch"),
        F.count("days").alias("closed_with_days"),
        F.avg("days").alias("mean_days_to_close"),
    )
    return with_agency_name(per_code, agencies).select(
        "agency",
        "agency_name",
        "total",
        "not_closed",
        "resolution_mismatch",
        "closed_date_mismatch",
        "closed_with_days",
        "mean_days_to_close",
    )


def _store_and_agencies(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_store(spark, root), read_agencies(spark, root)


def resolution_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return resolution_audit(*_store_and_agencies(spark, root))


def closed_date_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return closed_date_audit(*_store_and_agencies(spark, root))


def backlog_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return backlog_by_status(*_store_and_agencies(spark, root))


def backlog_by_status_text_job(spark: SparkSession, root: str) -> DataFrame:
    return backlog_by_status_text(*_store_and_agencies(spark, root))


def resolution_mismatch_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return resolution_mismatch_requests(*_store_and_agencies(spark, root))


def closed_date_mismatch_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return closed_date_mismatch_requests(*_store_and_agencies(spark, root))


def open_request_list_job(spark: SparkSession, root: str) -> DataFrame:
    return open_request_list(*_store_and_agencies(spark, root))


def request_state_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return request_state_labels(read_store(spark, root))


def agency_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return agency_scorecard(*_store_and_agencies(spark, root))
