"""From a table of documents to packed training sequences, in five stages.

Quality rules, exact and near deduplication, mixing of sources and packing. Each stage reads what the
one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm.exact_dedup import drop_duplicates
from ticketlake.llm.mixing import mix_sources, repeat_by_copies
from ticketlake.llm.near_duplicates import drop_near_duplicates
from ticketlake.llm.packing import pack_documents
from ticketlake.llm.quality_rules import keep_good
from ticketlake.llm.storage import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return repeat_by_copies(mix_sources(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact deduplication", distinct_documents),
    ("near deduplication", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each one's result written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
