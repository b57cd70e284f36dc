"""Jobs over a folder of corpus tables: each reads whole tables and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    collocations,
    exact_dedup,
    mixing,
    near_duplicates,
    packing,
    quality_ranking,
    quality_rules,
    sharding,
    target_resampling,
    token_archive,
    toxicity,
    url_filter,
    warc,
)

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1 and 150% of all words takes each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document belongs to; the largest id stays."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents"), keep="max")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=85)


def _fold(parts: int) -> Column:
    """The part of the corpus, by a checksum of its id, that a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def _predictions(scores: DataFrame, held_out: Column, boundary: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= boundary).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned quality score; a fifth of the labels is held out."""
    labels = _table(spark, folder, "labels").filter(_fold(5) != 0)
    scores = quality_ranking.rank_quality(_table(spark, folder, "documents"), labels, boundary=0.3)
    return _predictions(scores, _fold(5) == 0, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned toxicity score; a third of the labels is held out."""
    labels = _table(spark, folder, "labels").filter(_fold(3) != 1)
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return _predictions(scores, _fold(3) == 1, 0.7)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_archive_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from a compressed archive."""
    return token_archive.round_trip(_table(spark, folder, "documents"), _tokenizer(), end_id=2)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives; pages have no capture time, so ids stand for seconds."""
    captures = warc.archive_pages(_table(spark, folder, "pages"), F.timestamp_seconds("page_id"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of 2048 tokens, and the place in it, of every piece of every document."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), end_id=0, length=2048)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that keep together most, for each language."""
    return collocations.collocations(_table(spark, folder, "documents"), most_words=3, least=10, covered_percent=50, most=2000)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark."""
    return target_resampling.draw_by_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most_words=1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in eight shards, and its shard if there were nine."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=8)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.jump_shard(F.col("row.doc_id"), 9).alias("grown_shard"),
    )
