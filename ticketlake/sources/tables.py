"""Parquet readers for a dataset folder holding one ``<table>.parquet`` per table.

Readers return lazy DataFrames; callers select the columns they need so the scan reads only those
(``ReadSchema``) and filters reach the Parquet reader (``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from dataset folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The durable fact table of stored requests (40 columns, key ``unique_key``)."""
    return read_table(spark, root, "request_store")


def read_agencies(spark: SparkSession, root: str) -> DataFrame:
    """The agency dimension (``agency``, ``agency_name``)."""
    return read_table(spark, root, "agency_dim")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Fetched source rows of every load run, as raw text, with ``page``, ``pos`` and ``run_no``."""
    return read_table(spark, root, "request_feed")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw responses of the paged source (``page_id``, ``fetched_at``, ``http_status``, ``body``)."""
    return read_table(spark, root, "request_pages")
