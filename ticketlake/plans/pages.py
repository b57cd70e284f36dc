"""Jobs over the landed raw responses of the paged source."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.numbering import consecutive_index
from ticketlake.sources.csv_pages import csv_page_ingest, page_validation, paged_read_until_stop, quarantine
from ticketlake.sources.remote import PagedRequestSource
from ticketlake.sources.tables import read_pages
from ticketlake.store import workspace


def page_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return page_validation(read_pages(spark, root)).drop("reason")


def csv_page_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse every valid page; invalid pages are written to a quarantine table with their reason."""
    pages = read_pages(spark, root)
    quarantine(pages).write.mode("errorifexists").parquet(workspace(spark, "page-quarantine"))
    return csv_page_ingest(pages)


def paged_read_until_stop_job(spark: SparkSession, root: str) -> DataFrame:
    return paged_read_until_stop(read_pages(spark, root))


def export_page_files(pages: DataFrame, folder: str) -> DataFrame:
    """Write each successful page body to ``folder/page-<n>.csv``, numbered 0.. in page_id order.

    The folder must be readable by every executor (a shared mount). Returns (page_number, page_id,
    bytes) per written page. Rewriting a page writes the same file again, so retried tasks are safe.
    """
    ok = pages.where(F.col("http_status") == 200)
    numbered = consecutive_index(ok.select("page_id"), "page_id", "page_number")
    target = folder.removeprefix("file:")

    def write(batches):
        os.makedirs(target, exist_ok=True)
        for pdf in batches:
            sizes = []
            for n, body in zip(pdf["page_number"], pdf["body"]):
                with open(os.path.join(target, f"page-{int(n):06d}.csv"), "w", encoding="utf-8", newline="") as fh:
                    fh.write(body)
                sizes.append(len(body.encode("utf-8")))
            yield pd.DataFrame({"page_number": pdf["page_number"], "page_id": pdf["page_id"], "bytes": sizes})

    joined = ok.join(numbered, "page_id").select("page_number", "page_id", "body")
    return joined.mapInPandas(write, "page_number int, page_id bigint, bytes long")


def fetch_pages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Landed pages read through the paged remote source with the given options."""
    spark.dataSource.register(PagedRequestSource)
    reader = spark.read.format(PagedRequestSource.name())
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def remote_paged_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """Serve a dataset's landed pages from files and fetch them again through the paged source.

    The file transport stands in for the HTTP service: the same partition-per-page reader, retry
    and failure rules run, and the result is the landed-pages table the parsers consume.
    """
    folder = workspace(spark, "page-files")
    written = export_page_files(read_pages(spark, root), folder).count()
    options = {"transport": "files", "folder": folder.removeprefix("file:"), "pages": str(written), "limit": "50000"}
    return fetch_pages(spark, options)
